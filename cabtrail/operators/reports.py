"""Text reports: the monthly destinations report and the earnings report.

A report is a DataFrame of ``(line_no, line)``.  The lines are assembled
from small aggregates (at most 12 months x 5 zones, or vendors x 12 months)
by ``unionByName`` of heading, data and blank lines, each carrying sort
keys; ``line_no`` is a ``row_number`` over those keys.  That window has no
partition key, which is acceptable only because it sees report lines, never
trips.  :func:`write_report` writes the lines, in order, as one UTF-8 file.
"""

from __future__ import annotations

import string
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.columns import money_text, plain_number_text
from cabtrail.operators.destinations import monthly_top_zones, zone_labels
from cabtrail.operators.earnings import earnings_levels
from cabtrail.sources import tablestore, workdir

# Fixed texts of the two reports, in report order; {names} are filled per line.
DESTINATION_TITLE = "Regioes de destino por mes ranqueadas de acordo com a frequencia."
DESTINATION_LINE = "{rank}. Regiao: {label} Frequencia: {count}"
EARNINGS_OVERALL = "Ganho medio geral no ano por milha: {rate}$ Com taxa de CC: {rate_fee}$."
EARNINGS_VENDOR = "Id Agencia {vendor} Total de viagens: {trips} Ganho medio: {per_trip}$ Ganho medio com taxa CC: {per_trip_fee}$"
EARNINGS_MONTHLY_TITLE = "Ganho medio por milha de cada agencia separados por mes de ocorrencia."
EARNINGS_MONTHLY = (
    "Id agencia: {vendor} Ganho medio por milha: {rate}$ Ganho medio por milha com CC: {rate_fee}$ "
    "Distancia total percorrida: {distance}"
)

NOT_AVAILABLE = "n/a"


#: Type in which reports add miles and dollars.
EXACT = "decimal(28,10)"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NOT_AVAILABLE))


def fill(template: str, **values: Column) -> Column:
    """A string column from a template: literal text with ``{name}`` fields
    replaced by the given columns."""
    parts = []
    for text, field, _, _ in string.Formatter().parse(template):
        if text:
            parts.append(F.lit(text))
        if field is not None:
            parts.append(values[field])
    return F.concat(*parts)


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _line(section: int, month, sub: int, vendor, line: Column) -> list[Column]:
    return [
        F.lit(section).alias("k_section"),
        _as_col(month).cast("int").alias("k_month"),
        F.lit(sub).alias("k_sub"),
        _as_col(vendor).cast("bigint").alias("k_vendor"),
        line.alias("line"),
    ]


def _number_lines(parts: list[DataFrame]) -> DataFrame:
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    order = Window.orderBy(
        "k_section", "k_month", "k_sub", F.col("k_vendor").asc_nulls_last(), F.col("line")
    )
    return lines.select(F.row_number().over(order).alias("line_no"), "line")


def destination_report(trips: DataFrame, zones: DataFrame, months: DataFrame, k: int = 5) -> DataFrame:
    """Lines of the yearly report of each month's k busiest drop-off zones."""
    spark = trips.sparkSession
    top = monthly_top_zones(trips, k).join(zone_labels(zones), "zone_id", "left")
    month_rows = months.select(F.col("month").cast("int").alias("month"), "month_name")
    title = spark.range(1).select(*_line(0, 0, 0, None, F.lit(DESTINATION_TITLE)))
    headings = month_rows.select(*_line(1, F.col("month"), 0, None, F.col("month_name")))
    ranked = top.select(
        *_line(
            1,
            F.col("month"),
            1,
            F.col("rank"),
            fill(
                DESTINATION_LINE,
                rank=F.col("rank").cast("string"),
                label=F.coalesce(F.col("zone_label"), F.lit(NOT_AVAILABLE)),
                count=F.col("trip_count").cast("string"),
            ),
        )
    )
    blanks = month_rows.select(*_line(1, F.col("month"), 2, None, F.lit("")))
    return _number_lines([title, headings, ranked, blanks])


def earnings_report(trips: DataFrame, months: DataFrame) -> DataFrame:
    """Lines of the earnings report: overall rate per mile, per-vendor
    earnings per trip and monthly per-vendor rates, each with and without the
    card fee.  Sums are decimal, so the order in which Spark adds rows never
    shows in the printed figures.  All figures come from one aggregate of the trips, written
    once (a few rows per vendor) and read by each section."""
    spark = trips.sparkSession
    amounts = ("trip_distance", "total_amount", "fare_amount")
    exact = trips.withColumns({name: F.col(name).cast(EXACT) for name in amounts})
    levels = workdir.materialize(earnings_levels(exact, Decimal("0.02")), "earnings-levels")
    month_rows = months.select(F.col("month").cast("int").alias("month"), "month_name")
    overall = levels.where(F.col("level") == "overall").select(
        *_line(
            0,
            0,
            0,
            None,
            fill(
                EARNINGS_OVERALL,
                rate=money_text(F.col("earnings_per_mile")),
                rate_fee=money_text(F.col("earnings_per_mile_with_fee")),
            ),
        )
    )
    after_overall = spark.range(1).select(*_line(0, 0, 1, None, F.lit("")))
    vendors = levels.where(F.col("level") == "vendor").select(
        *_line(
            1,
            0,
            0,
            F.col("vendor_id"),
            fill(
                EARNINGS_VENDOR,
                vendor=_text(F.col("vendor_id")),
                trips=F.col("trip_count").cast("string"),
                per_trip=money_text(F.col("earnings_per_trip")),
                per_trip_fee=money_text(F.col("earnings_per_trip_with_fee")),
            ),
        )
    )
    after_vendors = spark.range(1).select(*_line(1, 0, 1, None, F.lit("")))
    monthly_title = spark.range(1).select(*_line(1, 0, 2, None, F.lit(EARNINGS_MONTHLY_TITLE)))
    headings = month_rows.select(*_line(2, F.col("month"), 0, None, F.col("month_name")))
    monthly = levels.where(F.col("level") == "monthly").select(
        *_line(
            2,
            F.col("month"),
            1,
            F.col("vendor_id"),
            fill(
                EARNINGS_MONTHLY,
                vendor=_text(F.col("vendor_id")),
                rate=money_text(F.col("earnings_per_mile")),
                rate_fee=money_text(F.col("earnings_per_mile_with_fee")),
                distance=plain_number_text(F.col("total_distance")),
            ),
        )
    )
    blanks = month_rows.select(*_line(2, F.col("month"), 2, None, F.lit("")))
    return _number_lines([overall, after_overall, vendors, after_vendors, monthly_title, headings, monthly, blanks])


def write_report(lines: DataFrame, target: str) -> str:
    """Write the report lines in order as one UTF-8 text file, in place of
    any earlier report at ``target``.  The single partition holds only
    report lines."""
    ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
    return tablestore.replace_table(ordered, target, fmt="text")


def read_report(spark, target: str) -> DataFrame:
    """A written report as ``(line_no, line)``.

    The report is one text file, read by one task in file order; the row
    number follows that order.
    """
    text = spark.read.text(target)
    in_file_order = Window.orderBy(F.monotonically_increasing_id())
    return text.select(F.row_number().over(in_file_order).alias("line_no"), F.col("value").alias("line"))
