"""Naive reference implementations used to verify the corpus operators."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import tokenizers
import xxhash


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def load_reference_tokenizer(name: str = "word_bpe_49k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def token_ids(
    texts: list[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(items: list, has_edge) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = np.cumsum(np.array(list(vectors.values())) * vectors[query_id], axis=1)[
        :, -1
    ]
    candidates = [
        pair
        for pair in zip(vectors, scores.tolist(), strict=True)
        if pair[0] != query_id
    ]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


class SuffixTree:
    """A dict-based probabilistic suffix tree. None marks the start and end of a sequence."""

    def __init__(
        self, texts, depth, min_share, min_count, min_divergence, discount, strength
    ):
        self.depth = depth
        self.discount = discount
        self.strength = strength
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.retained = {()}
        for context, total in self.totals.items():
            is_frequent = total >= max(min_count, min_share * self.totals[()])
            if context and is_frequent and self.divergence(context) >= min_divergence:
                self.retained |= {context[start:] for start in range(len(context))}

    def events(self, text):
        tokens = [None, *words(text), None]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.depth) : i]), tokens[i]

    def probability(self, context, token) -> float:
        counts = self.after[context]
        total = self.totals[context]
        if not context:
            return (counts[token] + 1) / (total + len(counts) + 1)
        backoff_prob = self.probability(context[1:], token)
        backoff_mass = (self.strength + self.discount * len(counts)) * backoff_prob
        return (max(counts[token] - self.discount, 0) + backoff_mass) / (
            self.strength + total
        )

    def divergence(self, context) -> float:
        pairs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in [*self.after[()], "any unknown word"]
        ]
        assert math.isclose(sum(prob for prob, _ in pairs), 1)
        return sum(prob * math.log(prob / backoff_prob) for prob, backoff_prob in pairs)

    def scores(self, text) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, then unigram and full-tree log10 scores."""
        events = list(self.events(text))
        unigram_score = 0.0
        tree_score = 0.0
        for history, token in events:
            while history not in self.retained:
                history = history[1:]
            unigram_score += math.log10(self.probability((), token))
            tree_score += math.log10(self.probability(history, token))
        return (
            len(events),
            sum(token in self.after[()] for _, token in events),
            unigram_score,
            tree_score,
        )
