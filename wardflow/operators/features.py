"""Train-only feature preprocessing: fitted state, catalog and the wide matrix.

State is fitted on train rows only and is small (a few numbers per numeric
feature, the level list per categorical), so it is collected once.  Free-text
categoricals have more levels the more rows there are, so matrix rows are kept
as sparse vectors, whose size does not grow with the number of levels.  Medians
are exact and come from the distributed ``exact_percentiles``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import level_name, nan_to_null
from wardflow.operators.ordering import exact_percentiles

NUMERIC = ("age", "deprivation_decile", "comorbidity_count", "previous_admissions_12m", "initial_news2_score",
           "diagnosis_count", "secondary_diagnosis_count", "occupancy_rate", "staff_to_bed_ratio",
           "admission_hour", "admission_month")
BOOLEAN = ("weekend_admission",)
CATEGORICAL = ("sex", "postcode_region", "admission_type", "source_of_admission", "mobility_status",
               "primary_diagnosis_group", "primary_diagnosis_complexity", "admission_day_of_week",
               "admission_season")
PREDICTORS = NUMERIC + BOOLEAN + CATEGORICAL
MISSING_LEVEL = "__missing__"
IDENTIFIERS = ("admission_id", "patient_id", "ward_id")
TARGET = "target"
LEAKY_PARTS = ("discharge", "length_of_stay", "long_stay", "readmission", "outcome")


def _unpivot_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value")) for f in features
    ])).alias("_u")).select("_u.feature", "_u.value")


def fit_numeric(train: DataFrame, features: Sequence[str] = NUMERIC) -> DataFrame:
    """Per feature: exact median (0 if no values), then mean and population
    deviation after imputing with it (deviation 0 becomes 1), and the
    missing share before imputing."""
    long = _unpivot_numeric(train, features)
    med = exact_percentiles(long, ["feature"], "value", [0.5]).select("feature", F.col("value").alias("_med"))
    names = train.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _order int")
    med = names.join(med, "feature", "left").select("feature", "_order", F.coalesce("_med", F.lit(0.0)).alias("median"))
    imputed = long.join(F.broadcast(med), "feature").withColumn("_x", F.coalesce("value", "median"))
    stats = imputed.groupBy("feature", "_order", "median").agg(
        F.avg("_x").alias("mean"), F.stddev_pop("_x").alias("_sd"),
        F.avg(F.col("value").isNull().cast("double")).alias("missing_rate"))
    return stats.select("feature", "median", "mean",
                        F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"),
                        "missing_rate", "_order")


def fit_levels(train: DataFrame, categorical: Sequence[str] = CATEGORICAL,
               boolean: Sequence[str] = BOOLEAN) -> DataFrame:
    """Sorted levels per categorical (``__missing__`` only when train had NULLs)
    and the mode of each boolean (false on a tie or when empty)."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)).alias("level"))
        for c in categorical])).alias("_u")).select("_u.feature", "_u.level").distinct()
    levels = long.select("feature", "level",
                         (F.row_number().over(Window.partitionBy("feature").orderBy("level")) - 1).cast("int").alias("level_index"))
    modes = train.agg(*[F.struct(F.count_if(F.col(b) == F.lit(True)).alias("t"),
                                 F.count_if(F.col(b) == F.lit(False)).alias("f")).alias(b) for b in boolean])
    modes = modes.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("feature"), F.when(F.col(f"{b}.t") > F.col(f"{b}.f"), "true").otherwise("false")
                 .alias("level"), F.lit(0).alias("level_index")) for b in boolean])).alias("_m")).select("_m.*")
    return levels.unionByName(modes)


@dataclass
class FeatureState:
    """Fitted preprocessing state, small enough to keep on the driver."""
    numeric: dict[str, tuple[float, float, float]] = field(default_factory=dict)   # median, mean, scale
    boolean: dict[str, bool] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    strict: bool = False

    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str] = NUMERIC, boolean: Sequence[str] = BOOLEAN,
            categorical: Sequence[str] = CATEGORICAL) -> FeatureState:
        num = {r["feature"]: (r["median"], r["mean"], r["scale"])
               for r in fit_numeric(train, numeric).collect()}
        lv: dict[str, list[tuple[int, str]]] = {}
        boo: dict[str, bool] = {}
        for r in fit_levels(train, categorical, boolean).collect():
            if r["feature"] in boolean:
                boo[r["feature"]] = r["level"] == "true"
            else:
                lv.setdefault(r["feature"], []).append((r["level_index"], r["level"]))
        return cls({f: num[f] for f in numeric}, {b: boo[b] for b in boolean},
                   {c: [lvl for _, lvl in sorted(lv.get(c, []))] for c in categorical})

    def to_json(self) -> dict:
        return {"numeric": self.numeric, "boolean": self.boolean, "levels": self.levels}

    @classmethod
    def from_json(cls, d: dict) -> FeatureState:
        return cls({k: tuple(v) for k, v in d["numeric"].items()}, dict(d["boolean"]),
                   {k: list(v) for k, v in d["levels"].items()})

    def catalog_rows(self) -> list[tuple[int, str, str, str, str]]:
        """(position, output column, source feature, group, transformation) in matrix order.

        Distinct stored levels can map to one column name (``Home`` and
        ``home``).  With ``strict`` such a collision fails; otherwise later
        levels of the same name get a ``__2``, ``__3`` suffix in level order.
        """
        rows: list[tuple[str, str, str, str]] = []
        for f in self.numeric:
            rows += [(f"{f}__missing", f, "numeric", "missing_indicator"),
                     (f, f, "numeric", "median_impute_standardise")]
        for b in self.boolean:
            rows += [(f"{b}__missing", b, "boolean", "missing_indicator"), (b, b, "boolean", "mode_impute")]
        for c in self.levels:
            rows.append((f"{c}__missing", c, "categorical", "missing_indicator"))
            rows += [(name, c, "categorical", "one_hot") for name in self.level_columns(c)]
        names = [r[0] for r in rows]
        dupes = sorted(n for n, times in Counter(names).items() if times > 1)
        if dupes:
            raise ValueError(f"feature columns collide: {', '.join(dupes)}")
        return [(i + 1, *r) for i, r in enumerate(rows)]

    def level_columns(self, feature: str) -> list[str]:
        seen: dict[str, int] = {}
        out = []
        for lvl in self.levels[feature]:
            name = level_name(feature, lvl)
            if name in seen:
                if self.strict:
                    raise ValueError(f"feature columns collide: {name}")
                seen[name] += 1
                name = f"{name}__{seen[name]}"
            else:
                seen[name] = 1
            out.append(name)
        return out

    def output_columns(self) -> list[str]:
        return [r[1] for r in self.catalog_rows()]

    def number_columns(self) -> dict[str, Column]:
        """Missing flag and value of each numeric and boolean feature, in catalog order."""
        cols: dict[str, Column] = {}
        for f, (median, mean, scale) in self.numeric.items():
            x = nan_to_null(F.col(f).cast("double"))
            cols[f"{f}__missing"] = x.isNull().cast("double")
            cols[f] = (F.coalesce(x, F.lit(median)) - F.lit(mean)) / F.lit(scale)
        for b, mode in self.boolean.items():
            cols[f"{b}__missing"] = F.col(b).isNull().cast("double")
            cols[b] = F.coalesce(F.col(b), F.lit(mode)).cast("double")
        return cols

    def level_text(self, feature: str) -> Column:
        x = F.col(feature).cast("string")
        return F.coalesce(x, F.lit(MISSING_LEVEL)) if MISSING_LEVEL in self.levels[feature] else x

    def transform(self, df: DataFrame, keep: Sequence[str] = (), only: Sequence[str] | None = None) -> DataFrame:
        """The model matrix with a column of its own for each output column, or for those in ``only``."""
        cols = self.number_columns()
        for c, levels in self.levels.items():
            cols[f"{c}__missing"] = F.col(c).isNull().cast("double")
            for lvl, name in zip(levels, self.level_columns(c)):
                if only is None or name in only:
                    cols[name] = F.coalesce((self.level_text(c) == F.lit(lvl)).cast("double"), F.lit(0.0))
        return df.select(*keep, *[x.alias(n) for n, x in cols.items() if only is None or n in only])

    def encoded_columns(self) -> list[str]:
        """Plain columns of ``encode``; their number does not depend on the levels."""
        return [*self.number_columns(), *[f"{c}__{part}" for c in self.levels for part in ("missing", "level")]]

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The model matrix with each row as one sparse vector ``features``, in catalog order.

        Its parts are also plain columns: flags and numbers by name, and as
        ``<categorical>__level`` the index of the row's level, or the number of
        levels where train rows had no such level.
        """
        flags = [F.col(c).isNull().cast("double").alias(f"{c}__missing") for c in self.levels]
        rows = df.select(*keep, *[x.alias(n) for n, x in self.number_columns().items()], *flags,
                         *[self.level_text(c).alias(f"_{c}") for c in self.levels])
        parts = list(self.number_columns())
        if self.levels:
            index, one_hot = [f"{c}__level" for c in self.levels], [f"_{c}_one_hot" for c in self.levels]
            # One feature at a time, because a joint model gives unseen levels the same index in all features.
            for (c, levels), i in zip(self.levels.items(), index):
                rows = StringIndexerModel.from_labels(levels, f"_{c}", i, "keep").transform(rows)
            # Only the number of levels is kept as metadata, because their texts can be long.
            rows = rows.select(*[c for c in rows.columns if c not in index], *[F.col(i).cast("int").alias(i, metadata={
                "ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}}) for i, levels in zip(index, self.levels.values())])
            rows = OneHotEncoder(inputCols=index, outputCols=one_hot).fit(rows).transform(rows)
            parts += [part for c, hot in zip(self.levels, one_hot) for part in (f"{c}__missing", hot)]
        rows = VectorAssembler(inputCols=parts, outputCol="_features", handleInvalid="error").transform(rows)
        return rows.select(*keep, *self.encoded_columns(),
                           F.col("_features").alias("features", metadata={"columns": len(self.output_columns())}))


def feature_catalog(spark: SparkSession, state: FeatureState) -> DataFrame:
    return spark.createDataFrame(state.catalog_rows(), "position int, output_column string, source_feature string, "
                                                       "feature_group string, transformation string")


def leakage_guard(columns: Sequence[str], predictors: Sequence[str] = PREDICTORS,
                  excluded: Sequence[str] = ()) -> list[tuple[str, str]]:
    """Verdict per listed predictor: absent, identifier, target, excluded, leaky or allowed."""
    out = []
    present = set(columns)
    for f in predictors:
        low = f.lower()
        if f not in present:
            v = "absent"
        elif f in IDENTIFIERS:
            v = "identifier"
        elif f == TARGET:
            v = "target"
        elif f in excluded:
            v = "excluded"
        elif any(part in low for part in LEAKY_PARTS):
            v = "leaky"
        else:
            v = "allowed"
        out.append((f, v))
    return out


def assert_no_leakage(verdicts: list[tuple[str, str]]) -> None:
    bad = [f"{f}={v}" for f, v in verdicts if v != "allowed"]
    if bad:
        raise ValueError("predictor list rejected: " + ", ".join(bad))


def matrix_checks(matrix: DataFrame, feature_columns: Sequence[str], id_col: str = "admission_id") -> DataFrame:
    """Checks of a written matrix: one row per check with observed count and passed."""
    bad = None
    for c in feature_columns:
        cond = F.col(c).isNull() | F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf"))
        bad = cond if bad is None else bad | cond
    per_split = matrix.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"))
    overlap = (matrix.groupBy(id_col).agg(F.count_distinct("split").alias("_k"))
               .agg(F.count_if(F.col("_k") > 1).alias("n")))
    index_cols = [c for c in matrix.columns if c.lower().startswith("index")]
    t = per_split.agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("splits")).first()
    n_overlap = overlap.first()["n"]
    bad_rows, splits = int(t["bad"] or 0), int(t["splits"] or 0)
    rows = [("non_finite_or_null_values", bad_rows, bad_rows == 0),
            ("admissions_in_two_splits", int(n_overlap), n_overlap == 0),
            ("index_columns", len(index_cols), not index_cols),
            ("splits_present", splits, splits == 3)]
    return matrix.sparkSession.createDataFrame(rows, "check_name string, observed long, passed boolean")
