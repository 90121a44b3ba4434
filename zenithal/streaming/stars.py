"""Streaming jobs that update stars tables from revisions and export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from zenithal.functions.formulas import select_columns
from zenithal.jobs.revisions import merge_revisions, open_stars_table
from zenithal.plans import exports
from zenithal.plans.revisions import clean_revisions
from zenithal.sources.keyed_table import KeyedTable
from zenithal.sources.schemas import (
    CATALOG_SCHEMAS,
    STAR_EXPORTS,
    STAR_REVISIONS,
    STARS,
)
from zenithal.sources.storage import append_batch, read_table
from zenithal.streaming.base import StreamJob


class RevisionStream(StreamJob):
    """Applies revisions to `<output_path>/stars`, which is seeded from `initial_stars_df`."""

    source, key, arrival = STAR_REVISIONS, "revision_id", "received_at"

    def __init__(self, initial_stars_df: DataFrame, output_path: str):
        super().__init__(initial_stars_df.sparkSession, output_path)
        self.stars = open_stars_table(self.spark, f"{output_path}/{STARS}")
        self.stars.create(initial_stars_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append revision counts per star, then merge the revisions into the stars table."""
        counts_df = clean_revisions(batch_df).groupBy("hip").count()
        append_batch(counts_df, f"{self.output_path}/tallies", batch_id)
        merge_revisions(self.stars, batch_df, batch_id + 1)

    def result(self) -> DataFrame:
        """Return each revised star's current revision, revision count and stored state."""
        counts_df = read_table(
            self.spark, f"{self.output_path}/tallies", "hip BIGINT, count BIGINT"
        )
        totals_df = counts_df.groupBy("hip").agg(F.sum("count").alias("n_revisions"))
        value_columns = ("magnitude", "ra_hours", "dec_degrees")
        return select_columns(
            self.stars.records()
            .filter("revision_id IS NOT NULL")
            .join(totals_df, "hip"),
            "hip",
            "revision_id",
            "n_revisions",
            is_present="NOT is_deleted",
            **{name: f"IF(is_deleted, NULL, {name})" for name in value_columns},
        )


class ExportStream(StreamJob):
    """Upserts each star's latest export line into `<output_path>/stars` and keeps a file ledger."""

    source, key, arrival = STAR_EXPORTS, "file_id", "landed_at"

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        lineage_ddl = "landed_at TIMESTAMP_NTZ, file_id BIGINT, line_no BIGINT"
        schema = f"{CATALOG_SCHEMAS[STARS]}, {lineage_ddl}"
        self.stars = KeyedTable(
            spark, f"{output_path}/{STARS}", schema, ["hip"], exports.LINE_PRECEDENCE
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Parse the export files into lines."""
        return exports.parse_export_lines(df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine rejected records, upsert stars, and only then add the files to the ledger."""
        append_batch(
            exports.get_rejected_exports(batch_df),
            f"{self.output_path}/quarantine",
            batch_id,
        )
        self.stars.commit(exports.exported_stars(batch_df), batch_id + 1)
        append_batch(
            exports.build_file_report(batch_df), f"{self.output_path}/ledger", batch_id
        )

    def result(self) -> DataFrame:
        """Return the ledger with `n_current`, the number of current star records from each file."""
        schema = "file_id BIGINT, status STRING, n_good BIGINT, n_bad BIGINT"
        ledger_df = read_table(self.spark, f"{self.output_path}/ledger", schema)
        current_counts_df = (
            self.stars.read().groupBy("file_id").agg(count("*").alias("n_current"))
        )
        return ledger_df.join(current_counts_df, "file_id", "left").fillna(
            {"n_current": 0}
        )
