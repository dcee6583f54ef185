"""Daily case-report files: header layouts and layout-independent raw columns.

A report file is a CSV snapshot of cumulative counts whose file name carries
the report date (``MM-DD-YYYY.csv``).  Its header changed five times, so each
file is classified by its header before any data line is read, and data lines
are split with the column order of their own file.  Mixing layouts in one CSV
read would silently apply one file's header to the others by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipulse.functions.dates import report_date

# The five known report headers, oldest first; the list index is the layout id.
LAYOUTS: list[list[str]] = [
    ["Province/State", "Country/Region", "Last Update", "Confirmed", "Deaths", "Recovered"],
    ["Province/State", "Country/Region", "Last Update", "Confirmed", "Deaths", "Recovered",
     "Latitude", "Longitude"],
    ["FIPS", "Admin2", "Province_State", "Country_Region", "Last_Update", "Lat", "Long_",
     "Confirmed", "Deaths", "Recovered", "Active", "Combined_Key"],
    ["FIPS", "Admin2", "Province_State", "Country_Region", "Last_Update", "Lat", "Long_",
     "Confirmed", "Deaths", "Recovered", "Active", "Combined_Key", "Incidence_Rate",
     "Case-Fatality_Ratio"],
    ["FIPS", "Admin2", "Province_State", "Country_Region", "Last_Update", "Lat", "Long_",
     "Confirmed", "Deaths", "Recovered", "Active", "Combined_Key", "Incident_Rate",
     "Case_Fatality_Ratio"],
]

# Header names that differ from the canonical column they feed.
HEADER_TO_COLUMN = {
    "Province/State": "state", "Province_State": "state",
    "Country/Region": "country", "Country_Region": "country",
    "Last Update": "last_update", "Last_Update": "last_update",
    "Latitude": "latitude", "Lat": "latitude",
    "Longitude": "longitude", "Long_": "longitude",
    "Incidence_Rate": "incidence_rate", "Incident_Rate": "incidence_rate",
    "Case-Fatality_Ratio": "case_fatality_ratio", "Case_Fatality_Ratio": "case_fatality_ratio",
}

# Canonical raw columns, in output order.
RAW_COLUMNS = [
    "fips", "admin2", "state", "country", "last_update", "latitude", "longitude", "confirmed",
    "deaths", "recovered", "active", "combined_key", "incidence_rate", "case_fatality_ratio",
]

_WIDEST = max(len(h) for h in LAYOUTS)
_FIELD_SCHEMA = ", ".join(f"f{i} string" for i in range(_WIDEST))


def _column_of(header_name: str) -> str:
    return HEADER_TO_COLUMN.get(header_name, header_name.lower())


def clean_line(line) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def clean_header(line) -> Column:
    """Drop one leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(clean_line(line), "^\ufeff", "")


def layout_of(header: Column) -> Column:
    """Layout id 0..4 of an exact header text, NULL for an unknown header."""
    expr = None
    for i, names in enumerate(LAYOUTS):
        hit = header == F.lit(",".join(names))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr


def report_files(lines: DataFrame) -> DataFrame:
    """One row per report file: path, date, layout, accepted, data_lines.

    A single partial aggregation per path reads the header (line 0) and counts
    the data lines, so a very large file never lands in one task whole.
    """
    files = lines.groupBy("path").agg(
        F.max(F.when(F.col("line_no") == 0, clean_header(F.col("line")))).alias("header"),
        F.count_if(F.col("line_no") > 0).alias("data_lines"),
    )
    layout = layout_of(F.col("header")).cast("int")
    return files.select(
        "path",
        report_date(F.col("path")).alias("date"),
        layout.alias("layout"),
        layout.isNotNull().alias("accepted"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """(path, date, layout) of every file with a header line, from line 0 alone.

    Each file has one line 0, so this is a narrow filter and projection: no
    shuffle, and the scan can skip row groups without a header line.
    """
    header = clean_header(F.col("line"))
    return lines.filter(F.col("line_no") == 0).select(
        "path", report_date(F.col("path")).alias("date"), layout_of(header).cast("int").alias("layout")
    )


def split_fields(line: Column) -> Column:
    """Split one CSV line into a struct of string fields f0..f13.

    Double quotes protect commas and a doubled quote stands for one quote.
    Missing trailing fields are NULL and extra fields are ignored.
    """
    return F.from_csv(
        clean_line(line),
        _FIELD_SCHEMA,
        {"escape": '"', "quote": '"', "mode": "PERMISSIVE"},
    )


def conform_columns(fields: Column, layout: Column) -> list[Column]:
    """Canonical raw columns from split fields, chosen by each row's layout."""
    out = []
    for name in RAW_COLUMNS:
        expr = None
        for lid, header in enumerate(LAYOUTS):
            idx = [i for i, h in enumerate(header) if _column_of(h) == name]
            if not idx:
                continue
            value = fields.getField(f"f{idx[0]}")
            hit = layout == F.lit(lid)
            expr = F.when(hit, value) if expr is None else expr.when(hit, value)
        value = expr if expr is not None else F.lit(None).cast("string")
        out.append(F.nullif(value, F.lit("")).alias(name))
    return out


def conform_rows(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files as canonical raw text columns.

    ``files`` (path, date, layout) defaults to :func:`file_headers`.  The join
    is on path; the per-file table is far smaller than the lines, so adaptive
    execution broadcasts it once measured, and otherwise splits skewed paths
    with its skew-join rule.
    """
    files = file_headers(lines) if files is None else files
    accepted = files.filter(F.col("layout").isNotNull()).select("path", "date", "layout")
    data = lines.filter(F.col("line_no") > 0).select("path", "line_no", "line")
    joined = data.join(accepted, "path")
    # The CSV split runs once per line in its own projection; the per-layout
    # column choice then only reads struct fields.
    staged = joined.select("path", "line_no", "date", "layout", split_fields(F.col("line")).alias("_f"))
    return staged.select(
        "path", "line_no", "date", "layout", *conform_columns(F.col("_f"), F.col("layout"))
    )
