"""Session helpers: checkpoint and output folders, and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "classica.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "classica") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the folder must be set (spark.checkpoint.dir or
    SparkContext.setCheckpointDir) and must be shared storage. Only a local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    folder = tempfile.mkdtemp(prefix="classica-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their side tables (models, histories, quarantines, stored splits).

    `classica.output.dir` if set; else `<spark.checkpoint.dir>/classica-output`,
    which stays the same across sessions (SparkContext adds a per-session
    subfolder to its own checkpoint folder, so that one is used only when no
    folder is configured).
    """
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/classica-output"


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_output(spark: SparkSession, folder: str) -> None:
    """Remove a folder that `fresh_output` named for this run."""
    fs, path = _fs(spark, folder)
    fs.delete(path, True)


class StepTable:
    """A table that every step of an iteration writes anew. The version before is removed, so disk use does not grow with the steps."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._folder = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        """Store the next version, which may be made from the one before, and read it back."""
        folder = fresh_output(self._spark, self._name)
        df.write.parquet(folder)
        self.remove()
        self._folder = folder
        return self._spark.read.schema(df.schema).parquet(folder)

    def remove(self) -> None:
        """Remove the version that this object wrote last."""
        if self._folder:
            remove_output(self._spark, self._folder)
            self._folder = None


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str, exist_ok: bool = False) -> bool:
    """Publish a small marker file atomically: write a unique temporary file, then rename it.

    Markers are written once. When one already exists, returns False if
    `exist_ok` (a replayed commit of equivalent content), else raises.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:12]}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        if exist_ok and fs.exists(p):
            return False
        raise RuntimeError(f"could not publish marker {path}")
    return True


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(path, size) of the files under a folder, from the Hadoop file system listing."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        st = it.next()
        out.append((str(st.getPath().toString()), int(st.getLen())))
    return sorted(out)
