"""Published results: JSON Lines folders, one per result, under a run folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType


def sink_json(df: DataFrame, uri: str) -> None:
    """Write a result as a folder of JSON Lines, null fields kept.

    Executors write their own partitions; nothing passes through the driver.
    The write fails if ``uri`` already exists, so a published result is never
    overwritten.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(uri)


def run_id_now() -> str:
    """A run folder name from the current UTC time, ``YYYYMMDDTHHMMSS``.

    It has no colon, so it is safe in Hadoop paths and globs.
    """
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a file or a folder, even an empty one), on
    any file system Spark can read; only the listing is read."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").limit(0).collect()
        return True
    except AnalysisException:
        return False


def publish_run(
    results: dict[str, DataFrame], root: str, run_id: str | None = None, parallelism: int | None = None
) -> dict[str, str]:
    """Write each named result to ``{root}/{run_id}/{name}``.

    Results are written by up to ``parallelism`` concurrent Spark jobs (by
    default one per result, at most 16), so small results do not wait on each
    other's file commits while executors sit idle.  Returns the
    folder of each result.  Every write refuses to overwrite, so a run folder
    that already holds results fails the run instead of mixing two runs.
    """
    run_id = run_id or run_id_now()
    folder = f"{root.rstrip('/')}/{run_id}"
    if results and path_exists(next(iter(results.values())).sparkSession, folder):
        raise FileExistsError(f"run folder {folder} already exists")
    paths = {name: f"{folder}/{name}" for name in results}
    workers = parallelism or min(len(results), 16)
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = [pool.submit(sink_json, df, paths[name]) for name, df in results.items()]
        for f in futures:
            f.result()
    return paths


def published_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows of each published JSON Lines result, ``(result_name, rows)``, from
    one job over all the written files (one line per row).  A result with no
    rows is listed with 0."""
    lines = spark.read.text(list(paths.values())).select(F.col("_metadata.file_path").alias("f"))
    folder_of = {p.rstrip("/").rsplit("/", 1)[-1]: n for n, p in paths.items()}
    names = spark.createDataFrame(
        [(name, folder) for folder, name in folder_of.items()], "result_name string, folder string"
    )
    counted = lines.groupBy(F.regexp_extract("f", r"/([^/]+)/[^/]+$", 1).alias("folder")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return names.join(counted, "folder", "left").select(
        "result_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def scan_json_results(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read a published result back with a declared schema.

    Reads JSON Lines folders as written by :func:`sink_json`, and also a file
    holding one JSON array of objects.
    """
    return spark.read.schema(schema).option("multiLine", False).json(uri)


def scan_json_array(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read a file that holds one JSON array of flat objects."""
    return spark.read.schema(schema).option("multiLine", True).json(uri)
