"""Secret scan: a random forest removes the false positives among candidate strings.

Candidates are long unbroken strings and, at any length, values assigned to a
credential name and passwords inside URLs.

The forest reads a candidate's length and make-up, how its characters follow
each other compared with the corpus, how much of it ordinary words explain, the
path it was found under and its neighbouring words.  The corpus statistics are
trigram counts over all documents; their table is bounded by the alphabet.
Everything is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import saved

INSIDE = r"[A-Za-z0-9+/_\-]"
CANDIDATE = rf"(?<!{INSIDE}){INSIDE}{{16,}}"
SPACE = r"[\x20\x09-\x0D]+"
#: Published credential formats: cloud access keys, code host, chat and payment tokens.
KNOWN_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})$"
NAME = r"(?:token|secret|passw(?:or)?d|pwd|credential|api[_\-]?key|access[_\-]?key)"
#: What stands ahead of a value assigned to a credential name, and of a password in a URL.
ASSIGNED = rf"(?i:{NAME})[\"']?\s{{0,9}}[=:]{{1,2}}\s{{0,9}}[\"']?"
USER = r"://[^\s/?#@:]*:"
ASSIGNED_VALUE = rf"{ASSIGNED}([^\s\"']*[^\s\"',;.)\]}}])"
URL_PASSWORD = rf"{USER}([^\s/?#]+)@"
SUSPECT = rf"{CANDIDATE}|{ASSIGNED_VALUE}|{URL_PASSWORD}"
NAMED = rf"(?i){NAME}\W*$|{USER}$"
DIGEST = r"(?i)(commit|revision|sha-?\d*|md5|checksum|digest|uuid|etag)\W*$"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
FEATURES = ["length", "digit_share", "upper_share", "distinct_share", "slashes", "transitions", "dictionary",
            "named", "digest", "assigned", "sample_path", "known_format"]
CONTEXT = ["named", "digest", "assigned"]
LABELLED_ROWS = 50_000  # labelled findings that a forest is trained on at most, about, half of them of each label
LEAST_NUMBER = 6  # digits; shorter plain numbers after a credential name are ordinary numbers


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, value, before, after, path, occurrences) for each distinct finding of a document.

    ``before`` holds the two words ahead of the value and what its own word has
    in front of it.  NULL and blank texts have no findings.
    """
    near = lambda step: F.coalesce(F.get("words", F.col("at") + step), F.lit(""))
    words = (docs.where(F.col("text").rlike(SUSPECT))
             .select("doc_id", F.col(path).cast("string").alias("path"), F.split("text", SPACE).alias("words"))
             .select("doc_id", "path", "words", F.posexplode_outer("words").alias("at", "word"))
             .select("doc_id", "path", "word", near(-2).alias("second"), near(-1).alias("first"), near(1).alias("after"))
             .withColumn("line", F.concat_ws(" ", "second", "first", "word"))
             .where(F.col("word").rlike(CANDIDATE) | F.col("line").rlike(ASSIGNED_VALUE) | F.col("word").rlike(URL_PASSWORD)))
    every = lambda column, pattern, group: F.regexp_extract_all(column, F.lit(pattern), F.lit(group))
    # The name may stand in a word before; values that lie in those words are found there.
    named = F.filter(F.array_union(every("line", ASSIGNED_VALUE, 1), every("word", URL_PASSWORD, 1)),
                     lambda value: F.contains("word", value) & ~F.array_contains("long", value))
    found = (words.withColumn("long", every("word", CANDIDATE, 0))
             .select("doc_id", "path", "word", "second", "first", "after", F.explode(F.concat("long", named)).alias("value")))
    before = F.concat_ws(" ", "second", "first", F.expr("substring_index(word, value, 1)"))
    return (found.select("doc_id", "value", before.alias("before"), "after", "path")
            .groupBy("doc_id", "value", "before", "after", "path").agg(F.count("*").alias("occurrences")))


def _trigrams(value: Column) -> Column:
    """Trigrams with word ends; digits count as 0 and other characters as a dot."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(value), r"[0-9]", "0"), r"[^a-z0]", ".")
    padded = F.concat(F.lit("^"), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3))


def character_table(docs: DataFrame) -> DataFrame:
    """Per trigram of all words of all texts: log probability of its last character, and whether words hold it often.

    At most 29 ** 3 rows, however large the corpus.
    """
    words = (docs.select(F.explode_outer(F.split("text", SPACE)).alias("word")).where("word <> ''")
             .groupBy("word").agg(F.count("*").alias("n")))
    counts = saved(words.select(F.explode(_trigrams(F.col("word"))).alias("gram"), "n")
                   .groupBy("gram").agg(F.sum("n").alias("n")), "trigrams")
    starts = counts.groupBy(F.substring("gram", 1, 2).alias("start")).agg(F.sum("n").alias("starts"))
    total = counts.agg(F.sum("n").alias("total"))
    return (counts.join(F.broadcast(starts), F.substring("gram", 1, 2) == F.col("start"))
            .join(F.broadcast(total))
            .select("gram", F.log((F.col("n") + 1) / (F.col("starts") + 29)).alias("log_p"),
                    (F.col("n") * 100_000 >= F.col("total")).alias("common")))


def finding_features(found: DataFrame, characters: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to findings (value, before, path)."""
    grams = found.select("value").distinct().select("value", F.explode(_trigrams(F.col("value"))).alias("gram"))
    unseen = F.lit(-12.0)
    shape = (grams.join(F.broadcast(characters), "gram", "left").groupBy("value")
             .agg(F.avg(F.coalesce("log_p", unseen)).alias("transitions"),
                  F.avg(F.coalesce(F.col("common").cast("double"), F.lit(0.0))).alias("dictionary")))
    length = F.length("value")
    share = lambda pattern: F.length(F.regexp_replace("value", pattern, "")) / length
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return found.join(shape, "value").select(
        *found.columns, "transitions", "dictionary",
        length.cast("double").alias("length"), share("[^0-9]").alias("digit_share"),
        share("[^A-Z]").alias("upper_share"),
        (F.size(F.array_distinct(F.split("value", ""))) / length).alias("distinct_share"),
        (length - F.length(F.replace("value", F.lit("/"), F.lit("")))).cast("double").alias("slashes"),
        flag(F.col("before").rlike(NAMED)).alias("named"), flag(F.col("before").rlike(DIGEST)).alias("digest"),
        flag(F.col("before").rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(F.col("path").rlike(SAMPLE_PATH)).alias("sample_path"),
        flag(F.col("value").rlike(KNOWN_FORMAT)).alias("known_format"))


def _short_number() -> Column:
    return (F.col("digit_share") == 1) & (F.col("length") < LEAST_NUMBER)


def _plainly_secret() -> Column:
    return (F.col("known_format") == 1) | ((F.col("named") == 1) & (F.col("digit_share") > 0) & ~_short_number())


def self_labelled(features: DataFrame) -> DataFrame:
    """Findings that say themselves what they are, with a ``label`` of 1 (secret) or 0.

    Secrets have a published format, or are named as one and hold a digit.  Others
    are numbers of less than ``LEAST_NUMBER`` digits, or named as a digest, or letters only
    and not named.  The rest stays out.  Use this where no reviewed findings exist.
    """
    secret = _plainly_secret()
    other = ((F.col("digest") == 1) | _short_number()
             | ((F.col("digit_share") == 0) & (F.col("named") == 0)))
    return features.withColumn("label", F.when(secret, 1.0).when(other, 0.0)).where("label IS NOT NULL")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source",
                 rows: int = LABELLED_ROWS) -> DataFrame:
    """All findings with ``probability`` and ``is_secret``.

    ``labelled`` holds reviewed findings (value, before, path, label); without it
    the findings label themselves.  Every other training row hides its
    neighbouring words, so that the forest also learns from the value alone.
    Without findings of both labels there is nothing to learn, and a finding is a
    secret only if it has a published format or is named as one.
    """
    characters = saved(character_table(docs), "characters")
    found = saved(finding_features(candidates(docs, path), characters), "findings")
    train = self_labelled(found) if labelled is None else finding_features(labelled, characters).where(
        "label IS NOT NULL")
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(counts) < 2:
        plain = _plainly_secret()
        return found.withColumn("probability", plain.cast("double")).withColumn("is_secret", plain)
    # Each label is sampled for itself, so that rare secrets stay in, and weighs the same in all.
    share = {label: max(1, -(-2 * n // rows)) for label, n in counts.items()}
    by_label = lambda values: F.when(F.col("label") == 1, F.lit(values[1.0])).otherwise(F.lit(values[0.0]))
    train = train.where(F.pmod(F.xxhash64("value", "before"), by_label(share)) == 0)
    train = train.withColumn("weight", by_label({k: share[k] * sum(counts.values()) / n for k, n in counts.items()}))
    hide = F.pmod(F.xxhash64("before", "value"), F.lit(2)) == 0
    train = train.withColumns({c: F.when(hide, 0.0).otherwise(F.col(c)) for c in CONTEXT})
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=11, labelCol="label", weightCol="weight")
    model = forest.fit(vectors.transform(train))
    scored = model.transform(vectors.transform(found)).withColumn(
        "probability", vector_to_array("probability")[1])
    return scored.select(*found.columns, "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source",
                   mark: str = "[secret removed]") -> DataFrame:
    """Replace every secret in the texts; all rows and columns stay, and n_chars follows the new text.

    Texts without a candidate pass by unchanged and are not shuffled.
    """
    secret = (scan_secrets(docs, labelled, path).where("is_secret").groupBy(F.col("doc_id").alias("_secret_id"))
              .agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("length"), "value")), asc=False)
                   .getField("value").alias("_values")))  # longest first, as one may hold another
    suspect = F.coalesce(F.col("text").rlike(SUSPECT), F.lit(False))
    # A short value may be an ordinary word elsewhere, so it is replaced only where it is assigned or in a URL.
    ahead = lambda value: F.when(value.rlike(rf"^{CANDIDATE}$"), F.lit(rf"(?<!{INSIDE})")).otherwise(
        F.lit(rf"(?<={ASSIGNED}|://[^\s/?#@:]{{0,99}}:)"))
    whole = lambda value: F.concat(ahead(value), F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                                   F.lit(rf"\E(?!{INSIDE})"))
    clean = F.aggregate("_values", F.col("text"), lambda text, value: F.regexp_replace(text, whole(value), F.lit(mark)))
    joined = docs.where(suspect).join(secret, F.col("doc_id").eqNullSafe(F.col("_secret_id")), "left")
    joined = joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_values").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return docs.where(~suspect).unionByName(joined.select(*[F.col(f"`{c}`") for c in docs.columns]))
