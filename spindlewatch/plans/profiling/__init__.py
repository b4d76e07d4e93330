"""Dataset profiling: size, layout, frequent values and summary failure rates."""
