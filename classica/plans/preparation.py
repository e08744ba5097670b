"""Jobs that validate, split, sample and reshape the sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classica.functions import vectors as V
from classica.operators import preparation as prep
from classica.operators import sampling
from classica.plans.common import corpus, samples, side_table
from classica.sources.csvtext import parse_labeled_csv
from classica.sources.pixels import scale_pixels as scale_images
from classica.sources.pixels import source_kind, valid_images
from classica.sources.tables import read_table


def assemble_features(spark: SparkSession, sf_dir: str, dataset: str = "faces", width: int | None = None) -> DataFrame:
    """Valid rows of one data set as (row_id, features, label); invalid rows go to `.quarantine`."""
    a = samples(spark, sf_dir, dataset, width)
    side_table(spark, "assemble_features", "quarantine", a.quarantine)
    return a.rows


def assemble_features_quarantine(spark: SparkSession, sf_dir: str, dataset: str = "faces") -> DataFrame:
    """The quarantined rows of one data set with their reason."""
    return samples(spark, sf_dir, dataset).quarantine


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per data set: rows, valid rows, default width, classes, null labels, largest |value|, duplicate points."""
    fr = read_table(spark, sf_dir, "feature_rows").select("row_id", "dataset", "features", "label")
    # Width per data set: most frequent non-null features length, smaller on ties.
    widths = (
        fr.where(F.col("features").isNotNull())
        .groupBy("dataset", F.size("features").alias("w")).count()
        .groupBy("dataset").agg(F.min_by("w", F.struct(-F.col("count"), F.col("w"))).alias("width"))
    )
    labelled = fr.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("label").isNotNull()).alias("labelled"),
        F.count_if(F.col("label").isNull()).alias("null_labels"),
    )
    info = labelled.join(widths, "dataset", "left")
    j = fr.join(F.broadcast(info), "dataset")
    from classica.sources.samples import non_finite

    valid = j.where(
        F.col("features").isNotNull() & (F.size("features") == F.col("width")) & ~non_finite(F.col("features"))
        & (~F.col("labelled") | F.col("label").isNotNull())
    )
    stats = valid.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_distinct("label").alias("classes"),
        F.max(F.array_max(F.transform("features", lambda x: F.abs(x)))).alias("max_abs"),
    )
    distinct_points = valid.groupBy("dataset", "features").agg(F.count(F.lit(1)).alias("c")).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("distinct_points")
    )
    out = info.join(stats, "dataset", "left").join(distinct_points, "dataset", "left")
    return out.select(
        "dataset",
        F.col("rows").cast("long"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("long").alias("valid"),
        F.col("width").cast("int"),
        F.coalesce(F.col("classes"), F.lit(0)).cast("long").alias("classes"),
        F.col("null_labels").cast("long"),
        F.col("max_abs").cast("double"),
        (F.coalesce(F.col("valid"), F.lit(0)) - F.coalesce(F.col("distinct_points"), F.lit(0))).cast("long").alias("duplicates"),
    )


def split_train_test(spark: SparkSession, sf_dir: str, dataset: str = "blobs", seed: int = 42, ratio: float = 0.8) -> DataFrame:
    """Exact-size reproducible train/test split of a data set's valid rows by the seeded hash."""
    rows = samples(spark, sf_dir, dataset).rows
    return sampling.split_train_test(rows.select("row_id"), seed, ratio).select("row_id", "split")


def sample_n(spark: SparkSession, sf_dir: str, dataset: str = "blobs", n: int = 8000, seed: int = 42) -> DataFrame:
    """Exactly n valid rows without replacement, chosen by the seeded hash, with their rank."""
    rows = samples(spark, sf_dir, dataset).rows
    return sampling.sample_n(rows.select("row_id"), n, seed).select("row_id", F.col("rank").cast("long"))


def sample_with_replacement(spark: SparkSession, sf_dir: str, dataset: str = "blobs", m: int | None = None,
                            seed: int = 42) -> DataFrame:
    """m draws (default: as many as there are valid rows, one training epoch)."""
    rows = samples(spark, sf_dir, dataset).rows.select("row_id")
    if m is None:
        m = rows.count()
    return sampling.sample_with_replacement(spark, rows, m, seed).select("draw", "row_id")


def add_bias(spark: SparkSession, sf_dir: str, dataset: str = "blobs", position: str = "last") -> DataFrame:
    """Every valid row's features with a constant 1.0 appended (or prepended)."""
    rows = samples(spark, sf_dir, dataset).rows
    return prep.add_bias(rows, position).select("row_id", "features", "label")


def recode_labels(spark: SparkSession, sf_dir: str, corpus_name: str = "forest", mapping: str = "12_to_01") -> DataFrame:
    """Two-class labels of a parsed corpus recoded as a model expects; unmapped rows written aside."""
    parsed = corpus(spark, sf_dir, corpus_name)
    mapped, unmapped = prep.recode_labels(parsed.rows, mapping)
    side_table(spark, "recode_labels", "quarantine", unmapped.select("line_id", "label", "reason"))
    return mapped.select("line_id", "label")


def one_hot(spark: SparkSession, sf_dir: str, dataset: str = "planar") -> DataFrame:
    """Indicator target over all classes of a data set for each labelled row."""
    rows = samples(spark, sf_dir, dataset).rows.where(F.col("label").isNotNull())
    classes = prep.class_list(rows)
    return prep.one_hot(rows, classes).select("row_id", "target")


def label_by_block(spark: SparkSession, sf_dir: str, dataset: str = "blobs", block: int = 200) -> DataFrame:
    """A label from each row's position in id order, in blocks of fixed size."""
    fr = read_table(spark, sf_dir, "feature_rows").where(F.col("dataset") == dataset)
    return sampling.label_by_block(fr.select("row_id"), block)


def filter_classes(spark: SparkSession, sf_dir: str, classes=(0, 1)) -> DataFrame:
    """Valid digit images of the chosen classes, with counts and priors per source kind."""
    images = valid_images(read_table(spark, sf_dir, "pixel_samples"), require_digit=True, expected_len=784).rows
    kept = images.where(F.col("digit").isin(*classes)).select("sample_id", "digit", "source_file").withColumn(
        "_kind", source_kind()
    )
    counts = kept.groupBy("_kind", "digit").agg(F.count(F.lit(1)).alias("class_count"))
    totals = kept.groupBy("_kind").agg(F.count(F.lit(1)).alias("_total"))
    model = counts.join(totals, "_kind")
    out = kept.join(F.broadcast(model), ["_kind", "digit"])
    return out.select(
        "sample_id", "digit", "source_file", F.col("class_count").cast("long"),
        (F.col("class_count") / F.col("_total")).alias("prior"),
    )


def signed_pair(spark: SparkSession, sf_dir: str, dataset: str = "planar", positive: int = 1, negative: int = 2) -> DataFrame:
    """Two classes augmented with a leading 1, the negative class negated."""
    rows = samples(spark, sf_dir, dataset).rows
    return prep.signed_pair(rows, positive, negative).select("row_id", "label", "y")


def scale_pixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid images scaled to [-1, 1]; invalid rows written aside with a reason."""
    images = valid_images(read_table(spark, sf_dir, "pixel_samples"), require_digit=False)
    side_table(spark, "scale_pixels", "quarantine", images.quarantine)
    return scale_images(images.rows).select("sample_id", "features", "digit")


def split_per_class(spark: SparkSession, sf_dir: str, dataset: str = "planar", share: float = 0.8) -> DataFrame:
    """The first rows of each class (by id) as train, the rest as test."""
    rows = samples(spark, sf_dir, dataset).rows
    return sampling.split_per_class(rows.select("row_id", "label"), share).select("row_id", "label", "split")


def read_labeled_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed measurement lines; malformed lines written aside with a reason."""
    parsed = parse_labeled_csv(read_table(spark, sf_dir, "csv_lines"))
    side_table(spark, "read_labeled_csv", "quarantine", parsed.quarantine)
    return parsed.rows


def stratified_folds(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Contiguous per-class folds 1..k of the parsed measurement rows."""
    rows = parse_labeled_csv(read_table(spark, sf_dir, "csv_lines")).rows
    return sampling.stratified_folds(rows.select("line_id", "label"), k).select("line_id", "label", "fold")


def extreme_points(spark: SparkSession, sf_dir: str, dataset: str = "correlated", k: int = 40) -> DataFrame:
    """Euclidean norm of every valid row and a flag on the k largest (ties to the lowest id)."""
    rows = samples(spark, sf_dir, dataset).rows
    flagged = sampling.flag_top_k(rows.withColumn("norm", V.l2_norm("features")), F.col("norm"), k)
    return flagged.select("row_id", "norm", "extreme")


def read_libsvm(spark: SparkSession, sf_dir: str, corpus_name: str = "forest") -> DataFrame:
    """Parsed sparse rows of one corpus; malformed lines and the skipped-line count written aside."""
    parsed = corpus(spark, sf_dir, corpus_name, persist=True)
    side_table(spark, "read_libsvm", "quarantine", parsed.quarantine)
    side_table(spark, "read_libsvm", "skipped", parsed.skipped)
    return parsed.rows


def vector_functions(spark: SparkSession, sf_dir: str, dataset: str = "vehicle") -> DataFrame:
    """Norms, argmax and argmin, activations and their derivatives for every valid row."""
    rows = samples(spark, sf_dir, dataset).rows
    x0 = F.col("features")[0]
    return rows.select(
        "row_id",
        V.l2_norm("features").alias("l2"),
        V.l1_norm("features").alias("l1"),
        V.dot("features", "features").alias("dot_self"),
        V.argmax("features").alias("argmax"),
        V.argmin("features").alias("argmin"),
        V.relu_sum("features").alias("relu_sum"),
        V.sigmoid(x0).alias("sigmoid"),
        F.tanh(x0).alias("tanh"),
        V.sigmoid_grad(x0).alias("sigmoid_grad"),
        V.tanh_grad(x0).alias("tanh_grad"),
        V.sign(x0).alias("sign"),
    )


# Reference SQL (DuckDB, tables as views) for the default parameters of the jobs above.

SPLIT_TRAIN_TEST_SQL = """
with fr as (select * from feature_rows where dataset = 'blobs'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and ((select count(label) from fr) = 0 or label is not null)),
ranked as (
  select row_id, row_number() over (order by ('0x' || substr(md5('42:' || row_id::varchar), 1, 15))::bigint, row_id) - 1 as r,
         count(*) over () as n
  from valid)
select row_id, case when r < floor(0.8 * n) then 'train' else 'test' end as split from ranked
"""

SAMPLE_N_SQL = """
with fr as (select * from feature_rows where dataset = 'blobs'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and ((select count(label) from fr) = 0 or label is not null)),
ranked as (
  select row_id, row_number() over (order by ('0x' || substr(md5('42:' || row_id::varchar), 1, 15))::bigint, row_id) - 1 as rank
  from valid)
select row_id, rank from ranked where rank < 8000
"""

ADD_BIAS_SQL = """
with fr as (select * from feature_rows where dataset = 'blobs'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1)
select row_id, list_concat(features::double[], [1.0]) as features, label::int as label from fr, w
where features is not null and len(features) = w.w
  and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
  and ((select count(label) from fr) = 0 or label is not null)
"""

ONE_HOT_SQL = """
with fr as (select * from feature_rows where dataset = 'planar'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id, label from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and label is not null),
classes as (select list(distinct label order by label) as cs from valid)
select row_id, list_transform(cs, lambda c: case when c = label then 1.0 else 0.0 end) as target from valid, classes
"""

LABEL_BY_BLOCK_SQL = """
select row_id, (floor((row_number() over (order by row_id) - 1) / 200))::int as label
from feature_rows where dataset = 'blobs'
"""

EXTREME_POINTS_SQL = """
with fr as (select * from feature_rows where dataset = 'correlated'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id, sqrt(list_sum(list_transform(features, lambda x: x * x))) as norm from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and ((select count(label) from fr) = 0 or label is not null))
select row_id, norm, row_number() over (order by norm desc, row_id) <= 40 as extreme from valid
"""

SIGNED_PAIR_SQL = """
with fr as (select * from feature_rows where dataset = 'planar'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id, features, label::int as label from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and label is not null)
select row_id, label,
       case when label = 1 then list_concat([1.0], features)
            else list_transform(list_concat([1.0], features), lambda v: -v) end as y
from valid where label in (1, 2)
"""

SCALE_PIXELS_SQL = """
select sample_id, list_transform(pixels, lambda p: (p / 255.0 - 0.5) / 0.5) as features, digit
from pixel_samples
where pixels is not null and len(pixels) = n_rows * n_cols
  and not list_bool_or(list_transform(pixels, lambda p: p is null or p < 0 or p > 255))
"""

SPLIT_PER_CLASS_SQL = """
with fr as (select * from feature_rows where dataset = 'planar'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id, label::int as label from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and label is not null),
r as (select row_id, label, row_number() over (partition by label order by row_id) - 1 as rk,
             count(*) over (partition by label) as nc from valid),
m as (select *, case when nc >= 2 then least(greatest(floor(0.8 * nc), 1), nc - 1) else floor(0.8 * nc) end as mc
      from r)
select row_id, label, case when rk < mc then 'train' else 'test' end as split from m
"""

SAMPLE_WITH_REPLACEMENT_SQL = """
with fr as (select * from feature_rows where dataset = 'blobs'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and label is not null),
r as (select row_id, row_number() over (order by row_id) - 1 as rk, count(*) over () as n from valid),
d as (select range as draw from range((select count(*) from valid)))
select d.draw, r.row_id
from d join r on r.rk = (('0x' || substr(md5('42:' || d.draw::varchar), 1, 15))::bigint % r.n)
"""

VECTOR_FUNCTIONS_SQL = """
with fr as (select * from feature_rows where dataset = 'vehicle'),
w as (select len(features) as w from fr where features is not null group by 1 order by count(*) desc, 1 limit 1),
valid as (
  select row_id, features from fr, w
  where features is not null and len(features) = w.w
    and not list_bool_or(list_transform(features, lambda x: x is null or isnan(x) or isinf(x)))
    and label is not null)
select row_id,
       sqrt(list_sum(list_transform(features, lambda x: x * x))) as l2,
       list_sum(list_transform(features, lambda x: abs(x))) as l1,
       list_sum(list_transform(features, lambda x: x * x)) as dot_self,
       (list_position(features, list_max(features)) - 1)::int as argmax,
       (list_position(features, list_min(features)) - 1)::int as argmin,
       list_sum(list_transform(features, lambda x: greatest(x, 0.0))) as relu_sum,
       1.0 / (1.0 + exp(-features[1])) as sigmoid,
       tanh(features[1]) as tanh,
       (1.0 / (1.0 + exp(-features[1]))) * (1.0 - 1.0 / (1.0 + exp(-features[1]))) as sigmoid_grad,
       1.0 - tanh(features[1]) * tanh(features[1]) as tanh_grad,
       sign(features[1])::int as sign
from valid
"""

DATASET_PROFILE_SQL = """
with w as (
  select dataset, arg_min(w, (-c, w)) as width from (
    select dataset, len(features) as w, count(*) as c from feature_rows where features is not null group by all)
  group by dataset),
lab as (select dataset, count(*) as rows, count(label) > 0 as labelled,
        count(*) - count(label) as null_labels from feature_rows group by dataset),
valid as (
  select f.* from feature_rows f join w using (dataset) join lab using (dataset)
  where f.features is not null and len(f.features) = w.width
    and not list_bool_or(list_transform(f.features, lambda x: x is null or isnan(x) or isinf(x)))
    and (not lab.labelled or f.label is not null)),
s as (
  select dataset, count(*) as valid, count(distinct label) as classes,
         max(list_max(list_transform(features, lambda x: abs(x)))) as max_abs,
         count(*) - count(distinct features) as duplicates
  from valid group by dataset)
select lab.dataset, lab.rows, coalesce(s.valid, 0) as valid, w.width::int as width,
       coalesce(s.classes, 0) as classes, lab.null_labels, s.max_abs,
       coalesce(s.duplicates, 0) as duplicates
from lab left join w using (dataset) left join s using (dataset)
"""
