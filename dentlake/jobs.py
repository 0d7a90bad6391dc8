"""Runnable jobs over a folder of damage tables.

Every job takes a ``SparkSession`` and the folder that holds the tables
(``damage_raw``, ``shard_lines``, ``shard_listing``, ``landing_log``, one
Parquet dataset each) and returns a ``DataFrame``.  Jobs that write data
write below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dentlake.functions import labels
from dentlake.functions.casts import lenient_double, lenient_int
from dentlake.operators import audits, cleaning, history, reporting
from dentlake.operators.ordering import number_rows
from dentlake.plans import daily, incremental, landing_run, mart, shards, stages
from dentlake.schema import NULL_COUNT_COLUMN, REPORT_SCHEMA, REPORT_YEAR, cleansed_schema
from dentlake.session import checkpointed, scratch_path
from dentlake.sources import files, jdbc, landing, shard_text


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the damage data folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw damage rows: 28 CSV text columns plus shard_id and landed_at."""
    return table(spark, tables_dir, "damage_raw")


def report_rows(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """The damage report of the landed rows (of one build year if given), computed lazily."""
    return reporting.damage_report(cleaning.cleanse(raw_rows(spark, tables_dir), year=year))


# Row-level operators over the raw rows.


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows over all 30 columns, written once with the counts logged."""
    raw = raw_rows(spark, tables_dir)
    out = scratch_path(spark, "deduplicated")
    grouped = cleaning.count_copies(raw, raw.columns)
    seen = Observation("deduplicate")
    observed = grouped.observe(
        seen, F.sum("_copies").alias("read"), F.count(F.lit(1)).alias("kept")
    )
    files.write_parquet(observed.drop("_copies"), out)
    read, kept = seen.get.get("read") or 0, seen.get.get("kept") or 0
    stages.log.info("Read %d records; removed %d duplicate records", read, read - kept)
    return files.read_parquet(spark, out)


def row_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with numNulls, the count of its null columns among all 30."""
    return cleaning.with_null_count(raw_rows(spark, tables_dir))


def null_threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with at most 20 nulls among their 30 columns, with numNulls."""
    return cleaning.null_threshold_filter(raw_rows(spark, tables_dir))


def sort_by_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows ordered by null count descending, damage_id, landed_at; with positions."""
    rows = cleaning.with_null_count(raw_rows(spark, tables_dir)).select(
        "damage_id", "shard_id", "landed_at", NULL_COUNT_COLUMN
    )
    order = [
        F.col(NULL_COUNT_COLUMN).desc(),
        F.col("damage_id").asc_nulls_first(),
        F.col("landed_at").asc_nulls_first(),
    ]
    return number_rows(rows, order, name="sort_position")


def non_empty_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose make, model and build_year are non-null and non-empty."""
    return cleaning.non_empty_filter(raw_rows(spark, tables_dir))


def min_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose build year reads as an int of at least 1990, typed as int."""
    return cleaning.min_year_filter(raw_rows(spark, tables_dir))


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's amount as a double, with missing, null and NaN amounts as 0.0."""
    filled = cleaning.fill_missing(raw_rows(spark, tables_dir))
    return filled.select("damage_id", "shard_id", "landed_at", "amount_damage")


# Scalar label and cast functions over the distinct values they meet.


def strip_spaces_and_dots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct make and model values with whitespace trimmed and spaces and dots deleted."""
    return audits.label_values(raw_rows(spark, tables_dir), labels.strip_spaces_and_dots)


def lowercase_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct make and model values, lowercased."""
    return audits.label_values(raw_rows(spark, tables_dir), labels.lowercase)


def strip_symbols_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct make and model values without symbols and non-ASCII letters."""
    return audits.label_values(raw_rows(spark, tables_dir), labels.strip_symbols)


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct make and model values with the cleansing job's normalisation."""
    return audits.label_values(raw_rows(spark, tables_dir), labels.normalize_label)


def lenient_int_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct build_year texts read leniently as int."""
    return audits.value_results(raw_rows(spark, tables_dir), ["build_year"], lenient_int)


def lenient_double_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct amount texts read leniently as double (no zero filling)."""
    return audits.value_results(raw_rows(spark, tables_dir), ["amount_damage"], lenient_double)


# Cleansing and its audits.


def cleanse_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleansing stage into a fresh cleansed dataset and return its rows."""
    out = scratch_path(spark, "cleansed")
    stages.cleanse_stage(raw_rows(spark, tables_dir), out)
    return files.read_parquet(spark, out)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, duplicates removed and rows kept, observed while the cleansed data is written."""
    counts = stages.cleanse_stage(raw_rows(spark, tables_dir), scratch_path(spark, "cleansed"))
    return spark.createDataFrame(
        [(counts.rows_read, counts.duplicates_removed, counts.rows_kept)],
        "rows_read bigint, duplicates_removed bigint, rows_kept bigint",
    )


def sparse_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows with more than 20 nulls, written to a quarantine dataset."""
    out = scratch_path(spark, "quarantine")
    stages.quarantine_stage(raw_rows(spark, tables_dir), out)
    return files.read_parquet(spark, out)


def rejected_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows removed by cleansing, by the first rule that removes them."""
    return audits.rejected_rows_report(raw_rows(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank counts for every raw column."""
    return audits.column_null_profile(raw_rows(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV rows that occur more than once, with copies and distinct shards."""
    return audits.duplicate_groups(raw_rows(spark, tables_dir))


def shard_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed shard: rows, distinct rows and rows with too many nulls."""
    return audits.shard_row_audit(raw_rows(spark, tables_dir))


def approx_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows read and an estimate of distinct raw rows, in one pass."""
    return audits.approx_duplicate_audit(raw_rows(spark, tables_dir))


def label_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw make/model spellings grouped under their normalised pair."""
    return audits.label_spelling_variants(raw_rows(spark, tables_dir))


# Report and ranking.


def grouped_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parsed amount per raw (build_year, country, make, model), skipping missing amounts."""
    return reporting.grouped_average(raw_rows(spark, tables_dir))


def damage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse into a dataset, then write the report CSV from it and read it back."""
    cleansed = scratch_path(spark, "cleansed")
    stages.cleanse_stage(raw_rows(spark, tables_dir), cleansed)
    return stages.report_stage(spark, cleansed, scratch_path(spark, "report"))


def grouped_average_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with row and missing-amount counts per group."""
    return reporting.grouped_average_with_counts(cleaning.cleanse(raw_rows(spark, tables_dir)))


def year_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of build year 2016."""
    return reporting.year_slice(report_rows(spark, tables_dir, REPORT_YEAR))


def rank_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row numbered within its country by mean damage."""
    return reporting.rank_in_group(report_rows(spark, tables_dir))


def top_n_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten report rows per country for 2016."""
    return reporting.top_n_per_group(report_rows(spark, tables_dir, REPORT_YEAR))


def top_n_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten report rows per country over all build years."""
    return reporting.top_n_all_years(report_rows(spark, tables_dir))


def top_n_every_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten report rows per build year and country."""
    return reporting.top_n_every_year(report_rows(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty report rows in key order."""
    return reporting.preview(report_rows(spark, tables_dir))


def top_damage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows to the 2016 top ten make/model pairs per country, as one lazy plan."""
    return reporting.top_n_per_group(report_rows(spark, tables_dir, REPORT_YEAR))


def daily_ranking_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2016 top ten per country as each past daily run would have published it."""
    return history.ranking_by_run(raw_rows(spark, tables_dir))


def top_damage_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The damage reports behind every entry of the 2016 top ten."""
    cleansed = checkpointed(cleaning.cleanse(raw_rows(spark, tables_dir), year=REPORT_YEAR))
    return history.ranking_evidence(cleansed, reporting.damage_report(cleansed))


def mart_length_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with a label too long for the mart."""
    return audits.mart_length_validation(report_rows(spark, tables_dir))


# Shard text.


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the arrived shards' text, parsed by position."""
    return shard_text.shard_records(table(spark, tables_dir, "shard_lines"))


def shard_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrived shard's header compared with the expected column names."""
    return shard_text.header_check(table(spark, tables_dir, "shard_lines"))


def ragged_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count is not 28, written with their text to a reject output."""
    out = scratch_path(spark, "rejects")
    files.write_parquet(shard_text.ragged_lines(table(spark, tables_dir, "shard_lines")), out)
    return files.read_parquet(spark, out).select("shard_id", "line_no", "fields")


# Sinks.


def parquet_sink(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a Parquet folder with all raw rows and read the folder back."""
    out = target or scratch_path(spark, "parquet-sink")
    files.write_parquet(raw_rows(spark, tables_dir), out)
    return files.read_parquet(spark, out)


def csv_sink(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a folder with the report as CSV (a header line per file) and read it back."""
    out = target or scratch_path(spark, "csv-sink")
    files.write_csv(report_rows(spark, tables_dir), out)
    return files.read_csv(spark, out, REPORT_SCHEMA)


def cleansed_by_year_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed rows with one folder per build year; read back 2016 only."""
    out = scratch_path(spark, "cleansed-by-year")
    stages.cleanse_stage(raw_rows(spark, tables_dir), out, partition_by=("build_year",))
    back = files.read_parquet(spark, out).where(F.col("build_year") == REPORT_YEAR)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in cleansed_schema().fields])



# Shard bookkeeping.


def missing_shard_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed shards with neither landed rows nor arrived text."""
    return shards.missing_shards(
        table(spark, tables_dir, "shard_listing"),
        raw_rows(spark, tables_dir),
        table(spark, tables_dir, "shard_lines"),
    )


def resume_stopped_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed shards that still need landing, with their attempts and last status."""
    return shards.shards_to_resume(
        table(spark, tables_dir, "shard_listing"), table(spark, tables_dir, "landing_log")
    )


def run_landing(spark: SparkSession, tables_dir: str, area: landing_run.LandingArea, run: str, cleansed_dir: str, report_dir: str) -> DataFrame:
    """Land what ``run`` has yet to land, then cleanse and report everything landed; the run's log entries.

    A stopped run is resumed by the same call.
    """
    tables = (table(spark, tables_dir, name) for name in ("shard_listing", "landing_log", "shard_lines", "delivery_lines"))
    entries = landing_run.land(area, run, *tables)
    stages.cleanse_stage(area.records(), cleansed_dir)
    stages.report_stage(spark, cleansed_dir, report_dir)
    return entries


def land_pending_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landing run from start to end; its log entries."""
    area = landing_run.LandingArea(spark, scratch_path(spark, "landing"))
    entries = run_landing(spark, tables_dir, area, "daily", scratch_path(spark, "cleansed"), scratch_path(spark, "report"))
    return entries.select("shard_id", "attempt", "status", "rows_written", "header_ok", "ragged_lines")


def land_listed_shards(
    spark: SparkSession, tables_dir: str, shard_paths: list[str], raw_dir: str
) -> DataFrame:
    """Land gzip shard files into ``raw_dir``; records landed per shard, with its listed id."""
    counts = landing.land_shards(spark, shard_paths, raw_dir)
    ids = table(spark, tables_dir, "shard_listing").select("shard_id", "shard_file").distinct()
    return counts.join(ids, "shard_file", "left").select("shard_id", "shard_file", "landed_rows")


# The mart.


def _report_csv(spark: SparkSession, tables_dir: str) -> str:
    """Cleanse and report the landed rows; return the report's CSV folder."""
    cleansed = scratch_path(spark, "cleansed")
    report = scratch_path(spark, "report")
    stages.cleanse_stage(raw_rows(spark, tables_dir), cleansed)
    stages.report_stage(spark, cleansed, report)
    return report


def mart_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report CSV, then load its whole folder into the emptied mart by position."""
    return mart.bulk_load(spark, _report_csv(spark, tables_dir))


def mart_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the mart with the report and define the 2016 top-ten view over it."""
    mart.bulk_load(spark, _report_csv(spark, tables_dir))
    return mart.define_top_view(spark)


def mart_create_table(spark: SparkSession, location: str) -> DataFrame:
    """Drop the mart and create it anew, empty, at ``location``; its columns and number of rows."""
    mart.create_mart_table(spark, location)
    return mart.table_columns(spark)


def mart_year_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the mart from landed rows, then reload only the years the arrived shards touch."""
    batch = arrived_records(spark, tables_dir)
    store = incremental.store_of(spark, scratch_path(spark, "store"), raw_rows(spark, tables_dir))
    mart.create_mart_table(spark, scratch_path(spark, "mart"))
    mart.overwrite_years(spark, store.report())
    incremental.take_in(store, batch, batch)
    years = incremental.cleansed_of(incremental.keyed_rows(batch)).select("build_year").distinct()
    mart.overwrite_years(spark, store.report().join(years, "build_year", "left_semi"))
    return mart.mart_rows(spark)


def jdbc_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the configured database table with the report and read it back."""
    url, name, props = jdbc.connection_settings(spark)
    jdbc.write_table(report_rows(spark, tables_dir), url, name, props)
    back = jdbc.read_table(spark, url, name, props)
    return back.select(
        F.col("build_year").cast("int"),
        F.col("country").cast("string"),
        F.col("make").cast("string"),
        F.col("model").cast("string"),
        F.col("avg_amount_damage").cast("double"),
    )


# Incremental updates by newly arrived and republished shards.


def arrived_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the arrived shards, landed from their text; a source of their own each,
    so that they add to the landed rows."""
    batch = landing.land_shard_text(table(spark, tables_dir, "shard_lines"), scratch_path(spark, "landed"))
    return batch.withColumn("source", F.concat(F.lit("arrived "), F.col("shard_id").cast("string")))


def cleanse_new_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the landed rows, then add the cleansed new rows of the arrived shards."""
    batch = arrived_records(spark, tables_dir)
    store = incremental.store_of(spark, scratch_path(spark, "store"), raw_rows(spark, tables_dir))
    incremental.take_in(store, batch, batch)
    return store.cleansed()


def report_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the landed rows, then update only the groups the arrived shards touch."""
    batch = arrived_records(spark, tables_dir)
    store = incremental.store_of(spark, scratch_path(spark, "store"), raw_rows(spark, tables_dir))
    incremental.take_in(store, batch, batch)
    return store.report()


def republished_shards_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after a later delivery replaced the shards it holds and added new ones."""
    lines = table(spark, tables_dir, "delivery_lines")
    source = F.col("shard_id").cast("string").alias("source")
    records = landing.land_shard_text(lines, scratch_path(spark, "delivered")).select("*", source)
    store = incremental.store_of(spark, scratch_path(spark, "store"), raw_rows(spark, tables_dir))
    incremental.take_in(store, records, lines.select(source))
    return store.report()


def daily_scheduled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over the landed rows and the arrived shards; returns the published view."""
    folders = daily.RunFolders(
        landed=scratch_path(spark, "landed"),
        cleansed=scratch_path(spark, "cleansed"),
        report=scratch_path(spark, "report"),
        mart=scratch_path(spark, "mart"),
    )
    return daily.daily_run(
        spark, raw_rows(spark, tables_dir), table(spark, tables_dir, "shard_lines"), folders
    )


# Added audits of landing health.


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed shard: rows, late rows (reported 30+ days before landing), unreadable dates."""
    return audits.late_row_audit(raw_rows(spark, tables_dir))


def shard_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed shard: declared, landed and written row counts, and whether they agree."""
    return shards.row_reconciliation(
        table(spark, tables_dir, "shard_listing"),
        raw_rows(spark, tables_dir),
        table(spark, tables_dir, "landing_log"),
    )


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country spellings that differ only in case or padding, with row counts."""
    return audits.country_spelling_variants(raw_rows(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full country names in the raw rows, matched to country codes."""
    return audits.country_name_variants(table(spark, tables_dir, "damage_raw"), table(spark, tables_dir, "country_names"))
