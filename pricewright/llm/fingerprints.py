"""Invertible fingerprints for finding the paragraphs that differ between two document versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the digests
of a text's distinct paragraphs (non-blank lines). Each digest is inserted into one cell in each of
three tables. A cell stores a count, the XOR of its digests and the XOR of their checksums.
Subtracting two fingerprints cancels their common digests. The difference is decoded by peeling:
recover the digest from each pure cell (a cell with a single digest), remove it from all its cells,
and repeat until the tables are empty or no pure cell remains.

Fingerprint size therefore limits the size of the decodable difference, not the length of the text.
All operations are per-row array expressions, with no shuffles or Python UDFs.
"""

from pyspark.sql import DataFrame

from pricewright.functions.expressions import with_expr_columns
from pricewright.llm.corpus import WORD_PATTERN, unique_column_name

# Cells in each of the three tables; enough to decode a difference of about 30 paragraphs.
DEFAULT_WIDTH = 16

_NUM_TABLES = 3
_GROWTH_FACTOR = 4
_MAX_RETRIES = 12
# Decoding is treated as failed after this many peeling rounds and is retried with larger tables.
_MAX_PEELS = 24


def with_fingerprint(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add or replace ``fingerprint``, the serialized non-empty cells for each row's ``text``.

    Texts with the same set of paragraphs have equal fingerprints. Null text is treated as empty.
    """
    return with_expr_columns(
        docs,
        fingerprint=_encode_fingerprint(
            _build_sketch(_paragraph_digests("text"), str(width)), width
        ),
    )


def compare_fingerprints(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add the ``difference`` between two stored fingerprint columns (see ``compare_versions``).

    Decoding cannot be retried without the texts. If the difference is too large, a fingerprint is
    null or the widths differ, ``decoded`` is false and ``likeness`` is null.
    """
    old_width, new_width = (
        f"bigint(split_part(`{name}`, '/', 1))" for name in (old_col, new_col)
    )
    temp_col = unique_column_name(pairs, "work")
    parsed = (
        f"struct({_decode_fingerprint(f'`{old_col}`')} AS old, {old_width} AS width,"
        f" IF({old_width} = {new_width}, {_decode_fingerprint(f'`{new_col}`')}, NULL) AS new)"
    )
    df = with_expr_columns(pairs, **{temp_col: parsed})
    df = with_expr_columns(
        df,
        difference=_reconcile(
            f"{temp_col}.old", f"{temp_col}.new", f"{temp_col}.width"
        ),
    )
    old_size = f"aggregate({temp_col}.old, 0, (total, cell) -> total + cell.count) div {_NUM_TABLES}"
    return _with_diff_report(df, old_size).drop(temp_col)


def compare_versions(
    pairs: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint two text columns and decode their difference, retrying with larger tables.

    Adds or replaces ``old_fingerprint``, ``new_fingerprint`` and the struct ``difference``. The
    struct holds the XXH64 digests of the ``removed`` and ``added`` paragraphs, the Jaccard
    similarity of the two paragraph sets (``likeness``), a ``decoded`` flag and the final ``width``.

    Rows are processed independently, regardless of ids or duplicates, and other columns pass
    through. Null text is treated as empty. Two texts without paragraphs have a ``likeness`` of 1.
    """
    digests_col = unique_column_name(pairs, "digests")
    cells_col = unique_column_name(pairs, "cells")

    def build_version_struct(expr_fn) -> str:
        return f"struct({expr_fn('old')} AS old, {expr_fn('new')} AS new)"

    def build_version_sketch(version: str, table_width: str = str(width)) -> str:
        return _build_sketch(f"{digests_col}.{version}", table_width)

    text_cols = {"old": f"`{old_col}`", "new": f"`{new_col}`"}
    df = with_expr_columns(
        pairs,
        **{
            digests_col: build_version_struct(
                lambda version: _paragraph_digests(text_cols[version])
            )
        },
    )
    df = with_expr_columns(
        with_expr_columns(
            df, **{cells_col: build_version_struct(build_version_sketch)}
        ),
        old_fingerprint=_encode_fingerprint(f"{cells_col}.old", width),
        new_fingerprint=_encode_fingerprint(f"{cells_col}.new", width),
        difference=_reconcile(f"{cells_col}.old", f"{cells_col}.new", f"{width}L"),
    )
    next_width = f"(tried.width * {_GROWTH_FACTOR})"
    retry = _reconcile(
        build_version_sketch("old", next_width),
        build_version_sketch("new", next_width),
        next_width,
    )
    retry_loop = (
        f"aggregate(sequence(1, {_MAX_RETRIES}), difference,"
        f" (tried, attempt) -> IF(size(tried.cells) = 0, tried, {retry}))"
    )
    df = with_expr_columns(df, difference=retry_loop)
    return _with_diff_report(df, f"size({digests_col}.old)").drop(
        digests_col, cells_col
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cell(index: str, count: str, digest: str, checksum: str) -> str:
    return f"struct({index} AS place, {count} AS count, {digest} AS digest, {checksum} AS checksum)"


def _paragraph_digests(text: str) -> str:
    paragraphs = f"filter(split(coalesce({text}, ''), '\\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    return f"array_distinct(transform({paragraphs}, paragraph -> xxhash64(paragraph)))"


def _cell_entries(digest: str, count: str, width: str) -> str:
    indices = (
        f"{n} * {width} + pmod(xxhash64({digest}, {n}), {width})"
        for n in range(_NUM_TABLES)
    )
    return f"array({', '.join(_cell(index, count, digest, f'hash({digest})') for index in indices)})"


def _merge_entries(entries: str) -> str:
    """Aggregate entries by cell index in one sort and one pass, dropping cells that cancel out."""
    is_last = "NOT entry.place <=> get(sorted, n + 1).place"
    group_ends = (
        f"array_compact(transform(sorted, (entry, n) -> IF({is_last}, n, NULL)))"
    )
    merge_step = _cell(
        "sorted[n].place",
        "total.count + sorted[n].count",
        "total.digest ^ sorted[n].digest",
        "total.checksum ^ sorted[n].checksum",
    )
    group_indices = "sequence(coalesce(get(ends, k - 1) + 1, 0), stop)"
    merged_cell = f"aggregate({group_indices}, {_cell('0L', '0', '0L', '0')}, (total, n) -> {merge_step})"
    merged_cells = _let(
        "ends", group_ends, f"transform(ends, (stop, k) -> {merged_cell})"
    )
    cells = _let("sorted", f"sort_array({entries})", merged_cells)
    return f"filter({cells}, cell -> cell.count != 0 OR cell.digest != 0 OR cell.checksum != 0)"


def _build_sketch(digests: str, width: str) -> str:
    return _merge_entries(
        f"flatten(transform({digests}, digest -> {_cell_entries('digest', '1', width)}))"
    )


def _reconcile(old_cells: str, new_cells: str, width: str) -> str:
    """Build SQL that subtracts two sketches and decodes the difference by peeling.

    The resulting struct includes the ``width``, the remaining ``cells`` and the ``peeled`` digests.
    """
    negated = _cell("cell.place", "-cell.count", "cell.digest", "cell.checksum")
    diff_cells = _merge_entries(
        f"concat({old_cells}, transform({new_cells}, cell -> {negated}))"
    )
    pure_cells = "filter(state.cells, cell -> abs(cell.count) = 1 AND cell.checksum = hash(cell.digest))"
    pure_digests = _distinct_digests(pure_cells)
    inverse_entries = _cell_entries("one.digest", "-one.count", "state.width")
    removal_entries = f"flatten(transform(pure, one -> {inverse_entries}))"

    def build_state(table_width: str, cells: str, peeled: str, stalled: str) -> str:
        return f"struct({table_width} AS width, {cells} AS cells, {peeled} AS peeled, {stalled} AS stuck)"

    remaining_cells = _merge_entries(f"concat(state.cells, {removal_entries})")
    peel_step = _let(
        "pure",
        pure_digests,
        build_state(
            "state.width", remaining_cells, "state.peeled || pure", "size(pure) = 0"
        ),
    )
    empty_digests = "CAST(array() AS array<struct<digest: bigint, count: int>>)"
    return (
        f"aggregate(sequence(1, {_MAX_PEELS}), {build_state(width, diff_cells, empty_digests, 'false')},"
        f" (state, pass) -> IF(state.stuck OR size(state.cells) = 0, state, {peel_step}))"
    )


def _distinct_digests(cells: str) -> str:
    """Deduplicate (digest, count) pairs by digest, since a digest can be in several pure cells."""
    sorted_digests = (
        f"sort_array(transform({cells}, cell -> struct(cell.digest, cell.count)))"
    )
    is_first = "NOT one.digest <=> get(listed, n - 1).digest"
    return _let("listed", sorted_digests, f"filter(listed, (one, n) -> {is_first})")


def _with_diff_report(df: DataFrame, old_size: str) -> DataFrame:
    """Replace the final decoder state in ``difference`` with the diff report."""

    def select_digests(count: int) -> str:
        return (
            f"sort_array(filter(difference.peeled, one -> one.count = {count}).digest)"
        )

    removed = select_digests(1)
    added = select_digests(-1)
    decoded = "size(difference.cells) <=> 0"
    jaccard = f"coalesce(try_divide({old_size} - size({removed}), {old_size} + size({added})), 1D)"
    report = (
        f"struct({decoded} AS decoded, difference.width AS width, {removed} AS removed,"
        f" {added} AS added, IF({decoded}, {jaccard}, NULL) AS likeness)"
    )
    # The generator blocks predicate pushdown, which would duplicate the peeling expression many times.
    return with_expr_columns(df, difference=f"explode(array({report}))")


def _encode_fingerprint(cells: str, width: int) -> str:
    encoded_cell = "concat_ws(':', cell.place, cell.count, cell.digest, cell.checksum)"
    return f"'{width}/' || array_join(transform({cells}, cell -> {encoded_cell}), ',')"


def _decode_fingerprint(fingerprint: str) -> str:
    encoded_cells = f"regexp_extract_all(split_part({fingerprint}, '/', 2), '[^,]+', 0)"
    field_types = ("bigint", "int", "bigint", "int")
    fields = (
        f"{field_type}(split_part(cell, ':', {n}))"
        for n, field_type in enumerate(field_types, 1)
    )
    return f"transform({encoded_cells}, cell -> {_cell(*fields)})"
