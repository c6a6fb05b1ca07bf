"""Landed CSV files kept as lines: parse them into typed records.

Landed files arrive as a table of physical lines ``(file_name, line_no,
line)``.  A record is usually one line, but a quoted field may hold a line
break, so a record can span lines.  Only lines with a quote can change whether
the next line starts inside a quoted field, and they are few, so they alone are
shuffled:

1. One pass over the lines gathers the lines with quotes, in chunks of
   ``chunk_lines`` line numbers, and every file's first record, its header.
   Each chunk tells how it ends, for both ways it may start; a summary of one
   row per chunk then settles how it does start, so that one huge file never
   lands in one task.
2. The outcome is kept in the shared checkpoint folder: the records with
   quotes, the headers, and the gaps in which a quoted field runs on over lines
   without quotes.  Gaps are rare.
3. All other lines are records as they stand.  They are read once more, meet
   the headers (broadcast after a look at their size), and are never shuffled.

``from_csv`` splits the records into fields, which are mapped to columns by the
names in the file's header, so files with reordered headers load correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import (OPENS_PATTERN, STAYS_OPEN_PATTERN, fields_sql, is_long_sql, parse_long_sql,
                                 strip_bom_sql)
from ..operators.joins import MAX_BROADCAST_BYTES
from ..session import saved

# Columns of a landed-lines table.
LINE_COLUMNS = ("file_name", "line_no", "line")
# Expected header names of the two kinds of landed files.
CLIENT_FILE_COLUMNS = ("id", "first_name", "last_name", "email", "country")
FINANCIAL_FILE_COLUMNS = ("id", "btc_a", "cc_t", "cc_n")
EXPECTED_COLUMNS = {"clients": CLIENT_FILE_COLUMNS, "financials": FINANCIAL_FILE_COLUMNS}

DEFAULT_CHUNK_LINES = 1 << 12


def _kind(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", 1)


# The lines with quotes of every chunk of a file, in order, and how the chunk
# ends: a line tells whether it ends inside a quoted field if it starts outside
# one (``opens``) and if it starts inside (``stays``).  ``even`` holds for a
# chunk that starts outside, ``odd`` for one that starts inside; the records are
# the first lines of those that were begun last.
CHUNKS_SQL = r"""
SELECT *, aggregate(quoted,
  named_struct('even', false, 'odd', true, 'even_record', CAST(NULL AS BIGINT), 'odd_record', CAST(NULL AS BIGINT)),
  (s, q) -> named_struct('even', IF(s.even, q.stays, q.opens), 'odd', IF(s.odd, q.stays, q.opens),
                         'even_record', IF(s.even, s.even_record, q.line_no),
                         'odd_record', IF(s.odd, s.odd_record, q.line_no))) AS ends
FROM (
  SELECT file_name, CAST(floor(line_no / :chunk_lines) AS BIGINT) AS chunk, max(line_no) AS last_line,
         min(CASE WHEN line <> '' THEN struct(line_no, line) END) AS first,
         array_sort(collect_list(CASE WHEN contains(line, '"') THEN struct(
           line_no, line, line RLIKE '{opens}' AS opens, line RLIKE '{stays_open}' AS stays) END)) AS quoted
  FROM {lines} GROUP BY 1, 2)
"""

# ``entries`` chains the chunks of each file: one that ends the same way from
# both starts settles how the next one starts, and chunks that turn one start
# into the other are counted.  Only these few columns meet by file; then every
# line with quotes learns how it starts and ends, the first line of its record,
# and up to where a quoted field runs on after it.
PARTS_SQL = """
WITH turns AS (
  SELECT file_name, chunk, first, ends.*, coalesce(count_if(ends.even AND NOT ends.odd) OVER before, 0) % 2 = 1 AS turned
  FROM {chunks}
  WINDOW before AS (PARTITION BY file_name ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
entries AS (
  SELECT *, coalesce(last_value(CASE WHEN even = odd THEN even <> turned END) IGNORE NULLS OVER before, false) <> turned
         AS entry, min(first) OVER (PARTITION BY file_name) AS header
  FROM turns
  WINDOW before AS (PARTITION BY file_name ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
begun AS (
  SELECT file_name, chunk, entry, CASE WHEN first = header THEN header END AS header,
         max(IF(entry, odd_record, even_record)) OVER (
           PARTITION BY file_name ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
  FROM entries
),
walked AS (
  SELECT c.file_name, header, last_line, aggregate(
    quoted, named_struct('open', entry, 'record', record, 'lines', array(named_struct(
      'part', IF(entry, 'gap', NULL), 'record_line', record, 'line_no', c.chunk * :chunk_lines - 1, 'line', ''))),
    (s, q) -> named_struct(
      'open', IF(s.open, q.stays, q.opens), 'record', IF(s.open, s.record, q.line_no),
      'lines', concat(s.lines, array(named_struct(
        'part', CASE WHEN s.open THEN IF(q.stays, 'open', 'end') WHEN q.opens THEN 'open' ELSE 'record' END,
        'record_line', IF(s.open, s.record, q.line_no), 'line_no', q.line_no, 'line', q.line)))),
    s -> s.lines) AS lines
  FROM {chunks} c JOIN begun b ON c.file_name = b.file_name AND c.chunk = b.chunk
)
SELECT file_name, part.part, part.record_line, part.line_no, part.line,
       CASE WHEN part.part IN ('gap', 'open') THEN part.gap_end END AS gap_end FROM (
  SELECT file_name, explode(concat(
    transform(lines, (l, i) -> named_struct(
      'part', l.part, 'record_line', l.record_line, 'line_no', l.line_no, 'line', l.line,
      'gap_end', coalesce(get(lines, i + 1).line_no, last_line + 1))),
    array(named_struct('part', IF(header IS NULL, NULL, 'header'), 'record_line', header.line_no,
                       'line_no', header.line_no, 'line', header.line, 'gap_end', 0)))) AS part
  FROM walked)
WHERE part.part IS NOT NULL
"""


def landed_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> tuple[DataFrame, int]:
    """``(file_name, record_line, record, header_line, header_text)``, one row per
    record, and how many fields the longest header has at most.

    ``record_line`` is the line number of the record's first line;
    ``header_line`` and ``header_text`` give the first line of the file's
    first record, its header.  Empty lines outside quotes are skipped; a line
    break inside quotes stays in the record's text as ``\\n``.  The lines with
    quotes are worked out when this is called, by a job of its own.
    """
    lines = lines.select("file_name", "line_no", "line")
    spark, args = lines.sparkSession, {"chunk_lines": int(chunk_lines)}
    statement = CHUNKS_SQL.replace("{opens}", OPENS_PATTERN).replace("{stays_open}", STAYS_OPEN_PATTERN)
    parts = saved(spark.sql(PARTS_SQL, args=args, chunks=saved(spark.sql(statement, args=args, lines=lines))))
    inner = F.sequence(F.col("line_no") + 1, F.col("gap_end") - 1)
    gaps = parts.where("gap_end - line_no > 1")
    size = parts.agg(
        F.sum(F.expr("CASE WHEN part = 'header' THEN octet_length(line) + octet_length(file_name) + 64 END")).alias("headers"),
        F.max(F.expr("CASE WHEN part = 'header' THEN length(line) - length(replace(line, ',')) + 1 END")).alias("fields"),
        F.sum(F.expr("(gap_end - line_no - 1) * (octet_length(file_name) + 64)")).alias("gaps")).first()

    def small(frame, measured):
        return F.broadcast(frame) if measured <= MAX_BROADCAST_BYTES else frame
    plain = lines.where("line <> '' AND NOT contains(line, '\"')")
    pieces = parts.where("part IN ('open', 'end')").select("file_name", "record_line", "line_no", "line")
    if size.gaps:
        inside = small(gaps.select("file_name", "record_line", F.explode(inner).alias("line_no")), size.gaps)
        pieces = pieces.union(saved(lines.join(inside, ["file_name", "line_no"]).select(pieces.columns)))
        plain = plain.join(inside, ["file_name", "line_no"], "left_anti")
    joined = pieces.groupBy("file_name", "record_line").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda piece: piece["line"]), "\n").alias("record"))
    headers = parts.where("part = 'header'").select(
        "file_name", F.col("line_no").alias("header_line"), F.col("line").alias("header_text"))
    records = (plain.select("file_name", F.col("line_no").alias("record_line"), F.col("line").alias("record"))
               .union(parts.where("part = 'record'").select("file_name", "record_line", "line")).union(joined))
    return records.join(small(headers, size.headers or 0), "file_name"), size.fields or 1


def parsed_records(lines: DataFrame, prefix: str | None = None,
                   chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Data records of the files (header records excluded) with their fields.

    Columns: ``file_name``, ``line_no`` (first line of the record),
    ``values`` (field values), ``header_names``.  ``prefix`` keeps only files
    whose name starts with it; the filter reaches the table scan.  A header
    must fit on one line (a header name holding a line break leaves its file
    without a usable header).
    """
    if prefix:
        lines = lines.where(F.col("file_name").startswith(prefix))
    records, width = landed_records(lines, chunk_lines)
    # One field more than any header has shows which records are too long.
    return records.where("record_line <> header_line").select(
        "file_name", F.col("record_line").alias("line_no"), F.expr(fields_sql("record", width + 1)).alias("values"),
        F.expr(fields_sql(strip_bom_sql("header_text"), width)).alias("header_names"))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _field_sql(name: str) -> str:
    """The raw value under header ``name`` (null when the header lacks it or
    the record is too short)."""
    position = f"array_position(header_names, {_literal(name)})"
    return f"CASE WHEN {position} > 0 THEN get(values, CAST({position} - 1 AS INT)) END"


def _has_all_sql(names: Sequence[str], header: str = "header_names") -> str:
    return " AND ".join(f"array_contains({header}, {_literal(n)})" for n in names)


def typed_records(records: DataFrame, columns: Sequence[str],
                  integer_columns: Sequence[str] = ("id",)) -> DataFrame:
    """Map parsed records to ``columns`` by header name.

    Records of files whose header lacks any of ``columns`` are dropped.
    Empty values become null; ``integer_columns`` are read as 64-bit
    integers, null when not plain digits.
    """
    out = []
    for name in columns:
        value = f"nullif({_field_sql(name)}, '')"
        text = parse_long_sql(value) if name in integer_columns else value
        out.append(F.expr(text).alias(name))
    return (records.where(F.expr(f"coalesce({_has_all_sql(columns)}, false)"))
            .select("file_name", "line_no", *out))


def read_landed_files(lines: DataFrame, kind: str, columns: Sequence[str] | None = None,
                      chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Typed records of every landed file of ``kind`` ('clients' or 'financials').

    Returns ``file_name`` and the expected columns of that kind, or only
    ``columns`` when given (other fields are never extracted).
    """
    expected = EXPECTED_COLUMNS[kind]
    typed = typed_records(parsed_records(lines, kind + "/", chunk_lines), expected)
    keep = ["file_name", *expected] if columns is None else list(columns)
    return typed.select(*keep)


def read_landed_kinds(lines: DataFrame, columns: dict[str, Sequence[str]],
                      chunk_lines: int = DEFAULT_CHUNK_LINES) -> dict[str, DataFrame]:
    """Typed records of several kinds of landed files from one parse.

    ``columns`` maps each kind to the columns to return.  All kinds come from
    the same parse plan, so a query using several of them shuffles the lines
    once and reuses that shuffle.
    """
    parsed = parsed_records(lines.where(_kind(F.col("file_name")).isin(*columns)), None,
                            chunk_lines)
    return {kind: typed_records(parsed.where(F.col("file_name").startswith(kind + "/")),
                                EXPECTED_COLUMNS[kind]).select(*cols)
            for kind, cols in columns.items()}


def _expected_sql(kind: str) -> str:
    """The expected header names of the file kind in ``kind``, as an array."""
    arrays = {k: "array(" + ", ".join(_literal(c) for c in cols) + ")"
              for k, cols in EXPECTED_COLUMNS.items()}
    return ("CASE " + " ".join(f"WHEN {kind} = {_literal(k)} THEN {a}" for k, a in arrays.items())
            + " END")


def header_report(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per file: kind, header names of line 1, whether all expected names are
    there and in the expected order, and the number of data records."""
    first_lines = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"))
    counts = (parsed_records(lines, None, chunk_lines)
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("data_records")))
    kind = "substring_index(file_name, '/', 1)"
    expected = _expected_sql(kind)
    has_all = f"coalesce(forall({expected}, c -> array_contains(header_columns, c)), false)"
    in_order = f"coalesce(header_columns = {expected}, false)"
    return (first_lines.join(counts, "file_name", "left")
            .withColumn("header_columns", F.expr(f"split({strip_bom_sql('line')}, ',')"))
            .selectExpr("file_name", f"{kind} AS kind", "header_columns",
                        f"{has_all} AS has_all", f"{in_order} AS in_order",
                        "CAST(coalesce(data_records, 0) AS BIGINT) AS data_records"))


def _problems_sql() -> str:
    id_raw = _field_sql("id")
    return ("array("
            "CASE WHEN size(values) < size(header_names) THEN 'too_few_fields' END, "
            "CASE WHEN size(values) > size(header_names) THEN 'too_many_fields' END, "
            f"CASE WHEN coalesce({id_raw}, '') = '' THEN 'missing_id' END, "
            f"CASE WHEN {id_raw} <> '' AND NOT {is_long_sql(id_raw)} THEN 'bad_id' END)")


def malformed_report(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(file_name, line_no, problem)`` for ragged records and unusable ids.

    Problems: ``too_few_fields`` / ``too_many_fields`` against the header's
    field count, ``missing_id`` for an empty or absent id field and
    ``bad_id`` for an id that is not plain digits fitting 64 bits.  Clean
    records give no row, and loading them is unaffected.
    """
    records = parsed_records(lines.where(_kind(F.col("file_name")).isin(*EXPECTED_COLUMNS)),
                             None, chunk_lines)
    return (records.select("file_name", "line_no", F.explode(F.expr(_problems_sql())).alias("problem"))
            .where(F.col("problem").isNotNull()))


def clean_records(lines: DataFrame, kind: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Typed records of ``kind`` that ``malformed_report`` doesn't list, with
    their file name and first line number."""
    records = parsed_records(lines, kind + "/", chunk_lines)
    clean = records.where(F.expr(f"NOT exists({_problems_sql()}, p -> p IS NOT NULL)"))
    return typed_records(clean, EXPECTED_COLUMNS[kind])


def load_reconciliation(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per landed client or financial file: data records, records with at
    least one quarantine problem, and records loaded by the typed reader.

    ``loaded`` is every data record when the file's header holds all
    expected names and 0 otherwise; records with problems still load (with
    a null id when the id is unusable), so ``quarantined`` and ``loaded``
    overlap.  One pass over the parsed records.
    """
    kinds = lines.where(_kind(F.col("file_name")).isin(*EXPECTED_COLUMNS))
    kind = "substring_index(file_name, '/', 1)"
    expected = _expected_sql(kind)
    problem = f"size(filter({_problems_sql()}, p -> p IS NOT NULL)) > 0"
    header_ok = f"coalesce(forall({expected}, c -> array_contains(header_names, c)), false)"
    per_file = parsed_records(kinds, None, chunk_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_records"),
        F.expr(f"count_if({problem})").alias("quarantined"),
        F.expr(f"count_if({header_ok})").alias("loaded"))
    files = kinds.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").selectExpr(
        "file_name", f"{kind} AS kind",
        *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}"
          for c in ("data_records", "quarantined", "loaded")])
