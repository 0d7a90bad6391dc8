"""The published ranking over time, and the damage reports behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dentlake.functions.casts import amount_or_zero, lenient_double
from dentlake.operators.cleaning import cleansed_projection, keep_condition
from dentlake.operators.reporting import SUM_COLUMNS, damage_order, damage_sums, mean_from_sums, top_n_per_group
from dentlake.schema import AVG_COLUMN, CSV_COLUMNS, RANK_COLUMN, REPORT_COLUMNS, REPORT_KEYS, REPORT_YEAR, TOP_N
from dentlake.session import checkpointed


def run_date(landed_at: Column) -> Column:
    """The day of the first daily run, at 09:30, that sees a row landed at ``landed_at``."""
    return F.date_add((landed_at - F.expr("INTERVAL '09:30:00.000001' HOUR TO SECOND")).cast("date"), 1)


def ranking_by_run(raw: DataFrame, year: int = REPORT_YEAR, n: int = TOP_N) -> DataFrame:
    """The top ``n`` per country as every daily run published it that saw new rows.

    Each distinct row counts from the first run that sees it.  A group's totals are
    added up over the runs at which they change, which gives its mean an interval of
    runs where it holds.  The ranking of a run takes the means that hold then, so no
    run reads the rows again.
    """
    runs = raw.select(run_date(F.col("landed_at")).alias("run_date")).distinct()
    # One row per run; numbers are easier to count through than dates with gaps.
    runs = checkpointed(runs.withColumn("run", F.row_number().over(Window.orderBy("run_date"))))

    rows = raw.where(keep_condition(year=year)).groupBy(F.struct(*CSV_COLUMNS).alias("r")).agg(F.min(run_date(F.col("landed_at"))).alias("run_date"))
    cleansed = rows.select("r.*", "run_date").select(*cleansed_projection(), "run_date").join(F.broadcast(runs), "run_date")
    changes = damage_sums(cleansed, (*REPORT_KEYS, "run"))

    so_far = Window.partitionBy(*REPORT_KEYS).orderBy("run")
    incomplete = F.count_if(F.col("exact_sum").isNull()).over(so_far) > 0
    totals = {c: getattr(F, how)(c).over(so_far) for c, how in SUM_COLUMNS.items()}
    totals["exact_sum"] = F.when(~incomplete, totals["exact_sum"])
    until = F.lead("run").over(so_far)
    summed = changes.select(*REPORT_KEYS, "run", until.alias("until"), *(total.alias(c) for c, total in totals.items()))
    means = summed.select(*REPORT_KEYS, mean_from_sums().alias(AVG_COLUMN), "run", "until")

    last = F.lit(runs.count())
    held = means.select(*REPORT_COLUMNS, F.explode(F.sequence("run", F.coalesce(F.col("until") - 1, last).cast("int"))).alias("run"))
    ranked = held.withColumn(RANK_COLUMN, F.row_number().over(Window.partitionBy("run", "country").orderBy(*damage_order())).cast("long"))
    return ranked.where(F.col(RANK_COLUMN) <= n).join(F.broadcast(runs), "run").select("run_date", *REPORT_COLUMNS, RANK_COLUMN)


def ranking_evidence(cleansed: DataFrame, report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The cleansed rows behind every entry of the top ten, with the amount that enters the mean.

    A null country is a country of its own.
    """
    entry = top_n_per_group(report, year).select(F.col("country").alias("of_country"), "make", "model", AVG_COLUMN, RANK_COLUMN)
    rows = cleansed.where(F.col("build_year") == year).join(entry, ["make", "model"]).where(F.col("country").eqNullSafe(F.col("of_country")))
    counted = amount_or_zero(lenient_double("amount_damage")).alias("counted_amount")
    return rows.select("country", RANK_COLUMN, "make", "model", AVG_COLUMN, "damage_id", "vehicle_id", "reported_at", counted)
