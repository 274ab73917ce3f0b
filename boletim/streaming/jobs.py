"""Streaming staging, deduplication, quarantine and running aggregates.

Raw files arrive in a folder; each job reads them with the file stream source
(schema fixed up front), stages rows exactly as the batch staging models do,
and writes with a checkpoint location, so a restart resumes from recorded
progress.  Sinks are exactly-once: the file sink commits through its own log,
and ``foreachBatch`` writers overwrite a whole result, write each batch to a
folder named by its batch id, so a replayed batch replaces itself, or append
only rows that the table lacks.
Writers drain what has arrived and stop (available-now) unless given a
processing-time ``interval``, for a long-running stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boletim.functions import in_range_or_null, month_start
from boletim.operators.quality import split_repeated
from boletim.plans import anomalies as an
from boletim.plans import outcomes as out
from boletim.plans.checks import ATTENDANCE_COLUMNS
from boletim.plans.incremental import refresh_outcomes
from boletim.plans.staging import stage
from boletim.session import LOOKUP_BYTES, cut_lineage

#: Largest batch, in rows, whose hashes are sent to the rows written before.
MOST_HASHES = LOOKUP_BYTES // 48


def read_arrivals(
    spark: SparkSession, path: str, schema: StructType, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream of raw rows from ``path``: a folder in which Parquet files arrive, or one file.

    The file source takes a plain path for a folder; as a pattern that only
    this path matches, it may name a single file too.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its input; surface its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def stage_to_table(
    arrivals: DataFrame, table: str, sink_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each arriving row, staged, to a Parquet staging table."""
    staged = stage(arrivals, table)
    writer = staged.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.outputMode("append").start()


def first_arrivals(batch: DataFrame, written: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``batch`` that are not yet among the ``written`` ones.

    Rows are told apart by their hashes, and only those that share one are
    compared and grouped.  All others stay where they are, in the order of
    arrival.  For a batch of usual size, the written rows stay there too.
    """
    if written is None:
        once, rest = split_repeated(batch, batch.columns)
        return rest.distinct() if once is None else once.unionByName(rest.distinct())
    hashes = batch.select(F.xxhash64(*batch.columns).alias("__hash"))
    if batch.count() <= MOST_HASHES:
        written = cut_lineage(written.join(F.broadcast(hashes), F.xxhash64(*batch.columns) == F.col("__hash"), "left_semi"))
    both = batch.withColumn("__new", F.lit(True)).unionByName(written.withColumn("__new", F.lit(False)))
    once, rest = split_repeated(both, batch.columns)
    firsts = rest.groupBy(*batch.columns).agg(F.every("__new").alias("__new"))
    return (firsts if once is None else once.unionByName(firsts)).where("__new").drop("__new")


def dedupe_to_table(
    arrivals: DataFrame, sink_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append only the first arrival of each distinct staged attendance row.

    The table itself is the memory of the rows seen so far.  So a batch that is
    replayed after a stop, even midway through its write, adds just what is missing.
    The table has to be one that this function began: a list of files that
    another streaming writer left in its folder would hide what is appended.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            written = batch.sparkSession.read.schema(batch.schema).parquet(sink_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            written = None
        first_arrivals(batch, written).write.mode("append").parquet(sink_path)

    writer = stage(arrivals, "frequencia").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def quarantine_to_tables(
    arrivals: DataFrame,
    schools: DataFrame,
    students: DataFrame,
    classes: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each arriving attendance row to the clean table or to quarantine.

    Parents are static tables joined to each batch; the batch is written to
    folders named by its id, so a replay after a failure overwrites the same
    folders and no row lands twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = an.with_attendance_orphan_flags(batch, schools, students, classes)
        accepted, held = an.split_quarantine(an.attendance_reasons(flagged))
        accepted.write.mode("overwrite").parquet(f"{clean_path}/lote={batch_id}")
        held.write.mode("overwrite").parquet(f"{quarantine_path}/lote={batch_id}")

    writer = stage(arrivals, "frequencia").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def _overwrite_result(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def attendance_by_school_month(arrivals: DataFrame, result_path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Running rows and mean valid rate per school and month; late rows update their month.

    The state holds one (rows, sum, count) per school and month, so it stays
    small however many rows arrive; the full result is rewritten each batch.
    """
    staged = stage(arrivals, "frequencia").where(F.col("id_escola").isNotNull() & F.col("data_inicio").isNotNull())
    rate = in_range_or_null("frequencia", 0, 100)
    agg = staged.groupBy("id_escola", month_start("data_inicio").alias("mes")).agg(
        F.count(F.lit(1)).alias("linhas"), F.sum(rate).alias("soma"), F.count(rate).alias("taxas")
    )
    result = agg.select(
        "id_escola", "mes", "linhas", (F.col("soma") / F.col("taxas")).alias("frequencia_media")
    )
    writer = result.writeStream.outputMode("complete").foreachBatch(_overwrite_result(result_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


# Row-level checks counted while attendance streams in: (kind, column, violating row).
def _stream_checks():
    out_ = [("not_null", c, F.col(c).isNull()) for c in ATTENDANCE_COLUMNS]
    out_.append(("accepted_range", "frequencia", F.coalesce(~F.col("frequencia").between(0, 100), F.lit(False))))
    for c in ("data_inicio", "data_fim"):
        inside = F.col(c).between(F.lit("2000-01-01").cast("date"), F.lit("2000-12-31").cast("date"))
        out_.append(("expression", c, F.coalesce(~inside, F.lit(False))))
    return out_


def attendance_check_counts(arrivals: DataFrame, result_path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Running violation counts of attendance's row-level checks (one global aggregate)."""
    checks = _stream_checks()
    staged = stage(arrivals, "frequencia")
    counts = staged.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(kind).alias("verificacao"), F.lit(col).alias("coluna"), F.col(f"v{i}").alias("violacoes"))
            for i, (kind, col, _) in enumerate(checks)
        ]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.inline(rows)).write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def pass_rates_by_age_band_stream(
    arrivals: DataFrame,
    students: DataFrame,
    enrolments: DataFrame,
    store: str,
    mart_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the age-band mart current as assessment rows arrive.

    Each batch is merged into stored outcomes, recomputing only the
    student-class pairs it touches (the batch id is the increment id, so a
    replayed batch replaces itself); the mart is then rewritten from the stored
    outcomes, which are far smaller than the assessments.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        outcomes = refresh_outcomes(
            spark, batch, f"lote-{batch_id}", f"{store}/recebidas", f"{store}/resultados", students, enrolments
        )
        out.pass_rates_by_age_band(outcomes).write.mode("overwrite").parquet(mart_path)

    writer = arrivals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()
