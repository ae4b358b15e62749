"""Silver kept up to date as report files land, with a log of what each file changed.

Every current file's distinct rows are kept with the file that holds them, by report, company and
fiscal year. A file that lands again takes back only its own rows: one that another current file
holds as well stays. A row is told by its columns that are not NULL, so columns found later do not
change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_or_zero, sum_money
from ..operators import report_silver as S
from ..operators import report_tree as T
from ..sources.versions import complete_parts, part_name, read_log, read_newest, write_version
from ..sources.workspace import materialise

PLACE = ["report", "corp", "fiscal_year"]
ORDER = ["fetched_at", "file_id"]


def _rows(files: DataFrame, report: str) -> DataFrame:
    """Distinct rows of each valid landing, as JSON of the columns that are not NULL."""
    run = S.run_report(files.where(F.col("report") == report))
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in run.columns]), {"ignoreNullFields": "true"})
    return (S.add_fiscal_year(run.leaves)
            .select("path", *ORDER, "report", "corp", "fiscal_year", money_or_zero(F.col("amount")).alias("amount"), content.alias("row"))
            .withColumn("hash", F.unhex(F.md5("row"))).dropDuplicates(["file_id", "hash"]))


def _log(held: DataFrame, new: DataFrame, landings: DataFrame) -> DataFrame:
    """What each landing adds and removes, from the files that hold a row before and after it."""
    following = Window.partitionBy("path").orderBy(*ORDER)
    turns = landings.select("path", *ORDER, F.lead(F.struct(*ORDER)).over(following).alias("until"), F.row_number().over(following).alias("n"))
    first = turns.where("n = 1").select("path", F.struct(*ORDER).alias("until"))
    start = F.lit(None).cast(first.schema["until"].dataType)
    spans = held.join(first, "path", "left").select(*PLACE, "hash", "amount", start.alias("since"), "until").unionByName(
        new.join(turns.select("file_id", "until"), "file_id").select(*PLACE, "hash", "amount", F.struct(*ORDER).alias("since"), "until"))
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
    events = (spans.select(*PLACE, "hash", "amount", F.posexplode(ends).alias("end", "e"))
              .where("end = 0 or e.at is not null")
              .groupBy(*PLACE, "hash", "e.at").agg(F.sum("e.step").alias("step"), F.max("amount").alias("amount")))
    # The files that hold one row are few.
    after = F.sum("step").over(Window.partitionBy(*PLACE, "hash").orderBy(F.col("at").asc_nulls_first()))
    change = F.when((F.col("after") > 0) & (F.col("after") == F.col("step")), 1).when((F.col("after") == 0) & (F.col("step") < 0), -1)
    return (events.withColumn("after", after).withColumn("change", change).where("at is not null and change is not null")
            .groupBy(F.col("at.file_id").alias("file_id"), *PLACE)
            .agg(F.count_if(F.col("change") == 1).alias("added"), F.count_if(F.col("change") == -1).alias("removed"),
                 sum_money(F.col("change") * F.col("amount")).alias("amount_change")))


def land_reports(files: DataFrame, store: str, run: int) -> None:
    """Fold landed report files into the Silver kept in ``store`` and log their changes.

    Files take effect one by one, by ``fetched_at`` and ``file_id``; those of earlier runs must come
    first. Only parts (report, company, fiscal year) with rows of these files, or of files that they
    replace, are written. A run that stopped is repeated under its number."""
    spark, state = files.sparkSession, f"{store}/held"
    landings = materialise(files.select("path", *ORDER, "report", "corp"), "landings")
    new = materialise(_rows(files, "pl").unionByName(_rows(files, "gl")), "landed-rows")
    own = {f"p-{r['report']}-{r['corp']}" for r in landings.select("report", "corp").distinct().collect()}
    held = read_newest(spark, state, run, [p for p in complete_parts(spark, state, run) if p.rpartition("-")[0] in own])
    held = new.where("false") if held is None else held.select(*new.columns)
    _log(held, new, landings).write.mode("overwrite").parquet(f"{store}/log/version={run}")

    paths = landings.groupBy("path").agg(F.max(F.struct(*ORDER)).alias("last"))
    current = new.join(paths.select("path", F.col("last.file_id").alias("file_id")), ["path", "file_id"], "left_semi")
    part = part_name(*PLACE)
    touched = materialise(new.select(part.alias("_part")).unionByName(
        held.join(paths, "path", "left_semi").select(part.alias("_part"))).distinct(), "touched-parts")
    kept = held.join(paths, "path", "left_anti").unionByName(current).withColumn("_part", part)
    write_version(kept.join(touched, "_part", "left_semi"), state, run, touched)


def kept_silver(spark: SparkSession, store: str, report: str) -> DataFrame:
    """The Silver rows of one report as kept in ``store``, with the columns that current files have."""
    rows = (read_newest(spark, f"{store}/held").where(F.col("report") == report).dropDuplicates(["hash"])
            .select(F.from_json("row", "map<string,string>").alias("m")))
    names = {r[0] for r in rows.select(F.explode(F.map_keys("m"))).distinct().collect()} - set(S.CONTEXT_COLUMNS)
    return S.add_fiscal_year(rows.select(*(F.element_at("m", F.lit(c)).alias(c) for c in [*S.CONTEXT_COLUMNS, *sorted(names)])))


def landing_log(spark: SparkSession, store: str, through: int) -> DataFrame:
    return read_log(spark, f"{store}/log", through)


# ---- column titles, parsed once per file -----------------------------------------------

def store_titles(files: DataFrame, store: str, run: int) -> DataFrame:
    """The normalised column titles (``names``) of each file by ``file_id``; NULL without column metadata.
    Only files that no earlier run has stored are parsed."""
    spark = files.sparkSession
    if run:
        files = files.join(read_log(spark, store, run - 1).select("file_id"), "file_id", "left_anti")
    T.parse_reports(files).select("file_id", "names").write.mode("overwrite").parquet(f"{store}/version={run}")
    return read_log(spark, store, run)


def layout_changes(titles: DataFrame) -> DataFrame:
    """Columns that appear or vanish from one file to the next of a company and report.

    ``titles`` has ``corp, report, period_start, names``, one row per current file."""
    turn = Window.partitionBy("corp", "report").orderBy("period_start")
    pairs = (titles.where("names is not null").withColumn("_before", F.lag(F.struct("period_start", "names")).over(turn))
             .where("_before is not null").withColumn("_old", F.col("_before.names")))

    def only(of: str, other: str, change: str):
        return F.transform(F.array_except(of, other), lambda c: F.struct(
            c.alias("col_name"), F.lit(change).alias("change"), F.array_position(F.col(of), c).cast("int").alias("position")))

    return (pairs.select("corp", "report", "period_start", F.col("_before.period_start").alias("previous_start"),
                         F.inline(F.concat(only("names", "_old", "added"), only("_old", "names", "removed"))))
            .select("corp", "report", "period_start", "col_name", "change", "position", "previous_start"))
