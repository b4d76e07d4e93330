"""CSV lines from files with different headers, aligned by column name in a single scan.

Each line is split once and carries the positions that its own header gives to the columns of the
combined table. The plan is thus the same for two header layouts as for two thousand.

Headers may name any number of columns, as when a file lacks its header and a data line is taken
for it. The names that most files use become columns. Values under all other names are kept as
text in the map ``other_fields``, so that one odd header does not widen every row.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spindlewatch.functions.parsing import parse, parse_sql
from spindlewatch.functions.text import (
    csv_fields,
    header_text,
    is_blank,
    strip_line_ending,
)
from spindlewatch.operators.lookup import fits_broadcast, join_lookup
from spindlewatch.operators.totals import total
from spindlewatch.workspace import checkpoint

MAX_TOP_LEVEL_COLUMNS = 1000
OTHER_FIELDS = "other_fields"

_OTHER_FIELDS_SQL = """map_filter(
    transform_values(other_positions, (name, position) -> get(fields, position)),
    (name, text) -> text <> ''
)"""

# Types in order of preference. Each has a bit, and a value sets the bits of all types it fits.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "boolean": 16}
INFERRED_TYPES = (*_TYPE_BITS, "string")


@dataclass(frozen=True)
class NamedLines:
    """Non-blank data lines whose fields can be addressed by the column names in ``names``.

    Beside the columns that identify a line, ``rows`` has ``line``, its ``fields``, the ``layout``
    and ``header_width`` of its file's header, the ``positions`` of ``names`` in it (-1 if absent)
    and any ``other_positions``. ``places`` has the ``position`` of every ``name`` in each layout.
    """

    rows: DataFrame
    names: tuple[str, ...]
    places: DataFrame

    @classmethod
    def from_lines(
        cls, lines: DataFrame, declared: Sequence[str] = (), ignored: Sequence[str] = ()
    ) -> "NamedLines":
        """From a table of ``path``, ``line_no`` and ``line`` in which line 1 is the header.

        The ``declared`` names come first, whether or not any header has them. Fields under the
        ``ignored`` names are not kept.
        """
        first_lines = lines.filter(col("line_no") == 1)
        headers = checkpoint(
            first_lines.select("path", header_text(col("line")).alias("header"))
        )
        names, places, layouts = _resolve_layouts(headers, declared, ignored)
        data = lines.filter(col("line_no") > 1).select("path", "line_no", "line")
        files = headers.select("path", _header_hash("header"))
        # Either way the lines are shuffled once at most; narrow lookups often spare even that.
        if fits_broadcast(layouts):
            data = join_lookup(data, files, ["path"]).join(broadcast(layouts), "layout")
        else:
            data = join_lookup(data, join_lookup(files, layouts, ["layout"]), ["path"])
        return cls(_with_fields(data), names, places)

    @classmethod
    def from_blocks(
        cls, blocks: DataFrame, declared: Sequence[str] = ()
    ) -> "NamedLines":
        """From blocks of whole lines, each with its ``header``, ``first_line_no`` and ``text``."""
        names, places, layouts = _resolve_layouts(
            blocks.filter(col("first_line_no") == 2), declared
        )
        placed = join_lookup(
            blocks.select("*", _header_hash("header")), layouts, ["layout"]
        )
        return cls(
            _with_fields(explode_block_lines(placed.drop("header"))), names, places
        )

    def without_repeated_headers(self) -> "NamedLines":
        """The lines that differ from their file's header."""
        return replace(
            self, rows=self.rows.filter(_header_hash("line") != col("layout"))
        )

    def with_column(self, name: str, value: Column) -> "NamedLines":
        """The same lines with one more column beside their fields."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def value(self, name: str, sql_type: str = "string") -> Column:
        """The field under one of ``names`` as ``sql_type``; null if missing, empty or unfit."""
        return expr(
            parse_sql(f"get(fields, positions[{self.names.index(name)}])", sql_type)
        )

    def table(self, types: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns, a column of each of ``names`` in its type, and the other fields.

        All columns of a type are converted in one loop. An expression for each would make more
        code than the JVM can compile in the time that most loads take.
        """
        numbers_of, values = defaultdict(list), []
        for number, sql_type in enumerate(types[name] for name in self.names):
            values.append(f"get(_{sql_type}, {len(numbers_of[sql_type])}) AS _{number}")
            numbers_of[sql_type].append(str(number))
        loops = [
            f"transform(array({', '.join(numbers)}), "
            f"n -> {parse_sql('get(fields, get(positions, n))', sql_type)}) AS _{sql_type}"
            for sql_type, numbers in numbers_of.items()
        ]
        converted = self.rows.selectExpr(
            *keep, *loops, f"{_OTHER_FIELDS_SQL} AS {OTHER_FIELDS}"
        )
        columns = _sanitize_column_names([*keep, OTHER_FIELDS, *self.names])[
            len(keep) + 1 :
        ]
        wide = converted.selectExpr(*keep, *values, OTHER_FIELDS)
        return wide.toDF(*keep, *columns, OTHER_FIELDS)

    def profile(self) -> DataFrame:
        """For every name in any header, the narrowest type that fits all its values, in one pass.

        Gives ``column_name``, ``inferred_type``, ``filled_rows`` and ``total_rows``.
        """
        cells = (
            self.rows.select("layout", posexplode("fields").alias("position", "text"))
            # The first position keeps its empty cells too, and so counts the rows.
            .filter((col("text") != "") | (col("position") == 0)).withColumn(
                "integer", parse("text", "bigint")
            )
        )
        by_place = checkpoint(
            cells.groupBy("layout", "position").agg(
                count("*").alias("cells"),
                count_if(col("text") != "").alias("filled"),
                bit_and(_compatible_type_mask()).alias("fits"),
            )
        )
        rows = by_place.agg(total("cells", col("position") == 0)).first()[0]
        fitting = [
            when(bit_and("fits").bitwiseAND(b) > 0, t) for t, b in _TYPE_BITS.items()
        ]
        return (
            self.places.join(by_place, ["layout", "position"], "left")
            .groupBy(col("name").alias("column_name"))
            .agg(
                coalesce(*fitting, lit("string")).alias("inferred_type"),
                total("filled").alias("filled_rows"),
                lit(rows).cast("bigint").alias("total_rows"),
            )
        )


def header_names_array(names: Sequence[str]) -> Column:
    """Header names as an array. None can hold a line feed, so they travel as one literal."""
    return F.slice(split(lit("\n".join(names)), "\n"), 1, len(names))


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Replace each block's ``first_line_no`` and ``text`` by rows of ``line_no`` and ``line``."""
    return (
        blocks.select("*", posexplode(split("text", "\n")).alias("_place", "line"))
        .withColumn("line_no", col("first_line_no") + col("_place"))
        .drop("first_line_no", "text", "_place")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    filled = lines.filter(~is_blank(col("line")))
    filled = filled.withColumn("line", strip_line_ending(col("line")))
    # Coming out of a generator, the split is not copied into every filter that reads a field.
    return filled.withColumn("fields", explode_outer(array(csv_fields(col("line")))))


def _header_hash(header: str) -> Column:
    return xxhash64(header).alias("layout")


def _resolve_layouts(
    headers: DataFrame, declared: Sequence[str], ignored: Sequence[str] = ()
) -> tuple[tuple[str, ...], DataFrame, DataFrame]:
    """The names that become columns, the places of all names, and a row for each distinct header.

    A name that a header repeats means its first place there.
    """
    numbered = transform(
        "names", lambda n, at: struct(n.alias("name"), at.alias("position"))
    )
    entries = F.filter(
        "by_name",
        lambda entry, at: (col("header") != "")
        & ~entry["name"].isin(*ignored)
        & ~entry["name"].eqNullSafe(get("by_name", at - 1)["name"]),
    )
    distinct = checkpoint(
        headers.groupBy("header")
        .agg(count("*").alias("files"))
        .withColumn("names", csv_fields(col("header")))
        .withColumns({"header_width": size("names"), "by_name": sort_array(numbered)})
        .select(
            _header_hash("header"),
            "files",
            "names",
            "header_width",
            entries.alias("entries"),
        )
    )
    places = distinct.select("layout", "files", "header_width", inline("entries"))
    most_used = (
        places.filter(col("header_width") <= MAX_TOP_LEVEL_COLUMNS)
        .groupBy("name")
        .agg(F.max("position").alias("position"), F.sum("files").alias("files"))
        .orderBy(desc("files"), "position", "name")
        .take(MAX_TOP_LEVEL_COLUMNS)
    )
    in_order = sorted(most_used, key=lambda row: (row.position, -row.files, row.name))
    names = tuple(dict.fromkeys([*declared, *(row.name for row in in_order)]))

    own = header_names_array(names)
    positions = transform(
        own, lambda name: array_position("names", name).cast("int") - 1
    )
    others = F.filter("entries", lambda entry: ~array_contains(own, entry["name"]))
    layouts = distinct.select(
        "layout",
        "header_width",
        positions.alias("positions"),
        when(size(others) > 0, map_from_entries(others)).alias("other_positions"),
    )
    return names, places.select("layout", "name", "position"), layouts


def _compatible_type_mask() -> Column:
    """The bits of all types that a cell's ``text`` fits, given its value as an ``integer``."""
    # A cast that fails is slow, so the range of the wide integer tells if the narrow type fits.
    return (
        when(
            col("integer").between(-(2**31), 2**31 - 1),
            _bits("int", "bigint", "double"),
        )
        .when(col("integer").isNotNull(), _bits("bigint", "double"))
        .when(parse("text", "double").isNotNull(), _bits("double"))
        .when(parse("text", "date").isNotNull(), _bits("date"))
        .when(parse("text", "boolean").isNotNull(), _bits("boolean"))
        .when(col("text") != "", _bits())
    )


def _bits(*sql_types: str) -> int:
    return sum(_TYPE_BITS[sql_type] for sql_type in sql_types)


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Names that a table can hold: an empty one, or one taken in any case, gains underscores."""
    taken, result = {""}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        result.append(name)
    return result
