"""Structured Streaming jobs over arriving extract files.

Each job reads a folder into which extract files (Parquet, same columns as
the batch extracts) arrive, in any order and any batch sizes, and keeps its
progress in a checkpoint folder, so a restart after a stop resumes from the
last committed micro-batch without losing or repeating lines.

- :func:`start_profile_upsert`: profile records upserted into the student
  table.  The newest record of a candidate wins, so applying a record twice or
  out of order cannot change the result.
- :func:`start_region_scores`: running students and mean proficiency per
  region: a stateful streaming aggregation joined to the static course
  dimensions, emitted after every batch.
- :func:`start_quarantine`: line validation; good lines go to an accepted
  folder, bad lines with their reasons to a quarantine folder, both through
  the exactly-once file sink.
- :func:`start_item_rates`: running share correct per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examstat.functions import booklet_code, parse_double, parse_long, strip_ws
from examstat.plans.model import ExamModel, explode_responses, parse_performance_lines, stored_students
from examstat.plans.store import Store, write_students
from examstat.session import materialize, path_exists
from examstat.streaming.incremental import IncrementalStore


def read_arrivals(spark: SparkSession, folder: str, like: DataFrame,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with the columns of ``like``.

    A micro-batch takes all waiting files unless ``files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(like.schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --------------------------------------------------------------------------
# Profile upsert
# --------------------------------------------------------------------------

def start_profile_upsert(spark: SparkSession, arrivals: str, raw_root: str, store: str,
                         wait: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert profile records arriving in ``arrivals`` into the student table of ``store``.

    A store without a model first gets the students of the performance extract
    in ``raw_root``.  Each micro-batch publishes one version in which only the
    parts with newer records are rewritten (see
    :class:`~examstat.streaming.incremental.IncrementalStore`).
    """
    like = spark.read.parquet(f"{raw_root.rstrip('/')}/perfil_estudante.parquet")
    target = Store(spark, store)
    if target.current() is None:
        bare = ExamModel.from_folder(spark, raw_root, profiles=False)
        bare.checkpoint_keys()
        version = target.next_version()
        version.tables["estudante"] = write_students(target, version, stored_students(bare))
        version.applied["desempenho"] = list(bare.lines.agg(F.max("nu_linha"), F.count(F.lit(1))).first())
        target.publish(version)
    refresh = IncrementalStore(spark, store, raw_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh.apply({"perfil_estudante": batch})

    query = (read_arrivals(spark, arrivals, like, files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{store}/_progress").trigger(availableNow=True).start())
    return _run(query, wait)


# --------------------------------------------------------------------------
# Running region scores
# --------------------------------------------------------------------------

def start_region_scores(spark: SparkSession, arrivals: str, raw_root: str, store: str,
                        digits: int = 3, wait: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Running students and mean proficiency per region as performance lines arrive.

    After every micro-batch the complete result is published as the table
    ``current`` of ``store``, and the regions updated by that batch are appended to
    ``store/updates`` with the batch id.
    """
    like = spark.read.parquet(f"{raw_root.rstrip('/')}/desempenho.parquet")
    model = ExamModel.from_folder(spark, raw_root)
    places = materialize(model.course_places().select("co_curso", "regiao"), "region_places")
    lines = parse_performance_lines(read_arrivals(spark, arrivals, like, files_per_trigger)).select("co_curso", "proficiencia")
    running = (lines.join(places, "co_curso")
               .groupBy("regiao")
               .agg(F.count(F.lit(1)).alias("total"), F.count("proficiencia").alias("n_prof"),
                    F.sum("proficiencia").alias("s_prof")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        mean = F.when(F.col("n_prof") > 0, F.col("s_prof") / F.col("n_prof"))
        result = batch.select("regiao", F.col("total").cast("bigint").alias("total"),
                              F.round(mean, digits).alias("prof_media"))
        past = f"{store}/updates"
        changed = result
        if path_exists(spark, past):
            # The last update of each region before this batch; a replayed batch compares with the same ones.
            last = (spark.read.parquet(past).where(F.col("batch_id") < batch_id).groupBy("regiao")
                    .agg(F.max_by(F.struct("total", "prof_media"), "batch_id").alias("last")))
            same = F.struct("total", "prof_media").eqNullSafe(F.col("last"))
            changed = (result.join(last, result["regiao"].eqNullSafe(last["regiao"]), "left")
                       .where(~same).select(result["regiao"], "total", "prof_media"))
        Store(spark, store).replace("current", result)
        (changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{store}/updates"))

    query = (running.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", f"{store}/_progress").trigger(availableNow=True).start())
    return _run(query, wait)


# --------------------------------------------------------------------------
# Quarantine of bad lines
# --------------------------------------------------------------------------

VALID_BOOKLETS = (1, 2)

# Reasons a performance line is quarantined, in report order.
REASONS = ("curso_nulo", "caderno_invalido", "nota_fora", "vetor_vazio", "vetor_curto")


def problems_of(desempenho: DataFrame) -> Column:
    """Array of the reasons that apply to each raw performance line.

    curso_nulo: no course code; caderno_invalido: booklet (NULL or 0 read as
    1) other than 1 or 2; nota_fora: overall score given but unparsable or
    outside 0-100; vetor_vazio: present (555) but no choice string;
    vetor_curto: choice string shorter than the booklet's item count.  The
    checks read only the line itself, so they run row by row in the stream.
    """
    nt_text = strip_ws("nt_ger")
    nt = parse_double("nt_ger")
    esc = F.col("ds_vt_esc_obj")
    checks = {
        "curso_nulo": parse_long("co_curso").isNull(),
        "caderno_invalido": ~booklet_code("co_caderno").isin(*VALID_BOOKLETS),
        "nota_fora": (nt_text.isNotNull() & (nt_text != "") & nt.isNull()) | (nt < 0) | (nt > 100),
        "vetor_vazio": (strip_ws("tp_pr_ger") == "555") & (esc.isNull() | (F.length(esc) == 0)),
        "vetor_curto": (F.length(esc) > 0) & (F.length(esc) < parse_long("nu_item")),
    }
    flagged = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in REASONS])
    return F.filter(flagged, lambda x: x.isNotNull())


def line_problems(desempenho: DataFrame) -> DataFrame:
    """``(nu_linha, motivo)`` for every reason of every line (batch form)."""
    return (desempenho.select("nu_linha", F.explode(problems_of(desempenho)).alias("motivo")))


def start_quarantine(spark: SparkSession, arrivals: str, raw_root: str, store: str,
                     wait: bool = True, files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate arriving performance lines: accepted lines and quarantined reasons.

    ``store/accepted`` receives the lines with no reason, unchanged;
    ``store/quarantine`` one ``(nu_linha, motivo)`` row per reason.
    """
    like = spark.read.parquet(f"{raw_root.rstrip('/')}/desempenho.parquet")
    stream = read_arrivals(spark, arrivals, like, files_per_trigger)
    judged = stream.withColumn("motivos", problems_of(stream))
    accepted = (judged.where(F.size("motivos") == 0).drop("motivos").writeStream.format("parquet")
                .option("path", f"{store}/accepted").option("checkpointLocation", f"{store}/_accepted")
                .trigger(availableNow=True).start())
    quarantined = (judged.where(F.size("motivos") > 0)
                   .select("nu_linha", F.explode("motivos").alias("motivo"))
                   .writeStream.format("parquet").option("path", f"{store}/quarantine")
                   .option("checkpointLocation", f"{store}/_quarantine").trigger(availableNow=True).start())
    return _run(accepted, wait), _run(quarantined, wait)


# --------------------------------------------------------------------------
# Running item correct rates
# --------------------------------------------------------------------------

def start_item_rates(spark: SparkSession, arrivals: str, raw_root: str, store: str,
                     wait: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Running share of correct answers per item as performance lines arrive.

    Each arriving line is expanded into its answers against the static
    booklet-item bridge (broadcast; bounded by twice the item lines), and a
    stateful aggregation keeps the counts per item.  After every micro-batch
    the complete result is published as the table ``current`` of ``store``.
    """
    like = spark.read.parquet(f"{raw_root.rstrip('/')}/desempenho.parquet")
    bridge = materialize(ExamModel.from_folder(spark, raw_root).placements, "item_rates_bridge")
    lines = parse_performance_lines(read_arrivals(spark, arrivals, like, files_per_trigger)).select(
        F.col("nu_linha").alias("co_vetor"), "co_caderno", "ds_vt_esc_obj", "ds_vt_ace_obj")
    answers = explode_responses(lines, bridge)
    running = (answers.groupBy("co_item")
               .agg(F.count(F.lit(1)).alias("n_respostas"),
                    F.count(F.when(F.col("acerto") == 1, F.lit(1))).alias("n_acertos"),
                    F.count("acerto").alias("n_com_acerto")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        rate = F.when(F.col("n_com_acerto") > 0, F.col("n_acertos") / F.col("n_com_acerto"))
        Store(spark, store).replace("current", batch.withColumn("p_acerto", rate))

    query = (running.writeStream.outputMode("complete").foreachBatch(emit)
             .option("checkpointLocation", f"{store}/_progress").trigger(availableNow=True).start())
    return _run(query, wait)
