"""Secret detection: regexes extract candidates and a random forest filters out false positives.

The forest is trained on labelled findings. Features include a candidate's length, character class
transitions, dictionary word coverage, document path and surrounding keywords. The trees are
compiled to a single SQL expression, so a scan runs entirely in the JVM.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    semi_join_docs,
    row_key,
    text_or_empty,
    anti_join_docs,
)
from tillhouse.operators.keyed import skew_join
from tillhouse.sources.scratch import Scratch

CONTEXT = 48
MASK = "<SECRET>"
_TOKEN = "[A-Za-z0-9_+/-]"
# Matches a token of at least 16 characters, or at least 8 if it is the value of an assignment.
CANDIDATE = (
    rf"(?<!{_TOKEN})(?={_TOKEN}{{8}})"
    rf"(?:{_TOKEN}{{16,}}+|(?<=[=:][ \t]{{0,2}}[\"']?){_TOKEN}++)(?:={{1,2}}+(?!{_TOKEN}|[\"']))?"
)
# Key prefixes used by well-known services.
_ISSUER_PREFIX = (
    "^(AKIA|ASIA|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|[sr]k[_-]|xox[abprs]-)"
)
# Keywords in a candidate's context or path that make a credential more or less likely.
SECRET_WORDS = (
    "apikey auth authorization bearer credential key passwd password pwd secret token"
)
HARMLESS_WORDS = (
    "checksum commit digest etag example hash id md revision sha uuid version"
)
SENSITIVE_PATHS = "conf config credentials deploy env prod production secrets settings"
HARMLESS_PATHS = (
    "doc docs example examples fixture fixtures lock mock sample test tests"
)
# Words commonly used in placeholders and identifiers.
PLACEHOLDER_WORDS = (
    "access account api change client default dummy enter example false get here insert manager "
    "name none null pass password placeholder redacted replace request sample secret service "
    "string test todo token true user value word xxx your key"
)


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, as SQL over `f0, f1, ...` for the fraction of positive votes."""

    votes: str
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a `score` column computed from `candidate`, `path`, `before` and `after`."""
        feature_cols = (
            feature.alias(f"f{index}")
            for index, feature in enumerate(
                build_feature_columns(self.dictionary).values()
            )
        )
        features_df = findings.drop("score").select(
            F.struct("*").alias("row"), *feature_cols
        )
        return features_df.select("row.*", F.expr(self.votes).alias("score"))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return candidates whose `score`, the fraction of positive votes, is at least `threshold`.

    See `find_candidates` for the other output columns and edge cases.
    """
    return forest.score(find_candidates(docs, path_col)).where(
        F.col("score") >= threshold
    )


def mask_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace every secret detected by `scan_secrets` with `MASK`.

    All rows, including duplicates, and all other columns are preserved; null texts stay null. As
    long as the count of rows with findings is small, no other text is shuffled.
    """
    scratch = Scratch(docs.sparkSession)
    is_secret = F.col("score") >= threshold
    replacement = F.struct(
        "number", F.when(is_secret, MASK).otherwise(F.col("candidate")).alias("shown")
    )
    changes = scratch.stage(
        forest.score(_extract_numbered_candidates(docs, path_col))
        .groupBy("row_key", "path")
        .agg(
            F.sort_array(F.collect_list(replacement)).alias("found"),
            F.max(is_secret).alias("changed"),
        )
        .where("changed")
        .select("row_key", F.struct("path").alias("place"), "found.shown")
    )
    path_key = F.struct(F.col(path_col).cast("string").alias("path")).alias("place")
    rows = semi_join_docs(docs, changes, scratch).select(
        F.struct("*").alias("row"), row_key(), path_key
    )
    gaps = F.split("row.text", CANDIDATE)
    segments = F.zip_with(gaps, "shown", lambda gap, token: F.concat_ws("", gap, token))
    masked_text = F.coalesce(F.array_join(segments, ""), "row.text")
    masked = skew_join(rows, changes, ["row_key", "place"], "left").select(
        F.col("row").withField("text", masked_text).alias("row")
    )
    return anti_join_docs(docs, changes, scratch).union(masked.select("row.*"))


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return `doc_id`, `path`, `start`, `end`, `candidate`, `before` and `after` per candidate.

    Offsets are zero-based code points, and `end` is exclusive. Null and empty texts have no
    candidates, and a null path carries no signal. Rows with a null id are scanned normally. Rows
    with the same id, path and text are deduplicated. Empty input returns an empty result. Texts are
    never truncated, and other columns are ignored regardless of their names.
    """
    return _extract_numbered_candidates(docs, path_col).drop("row_key", "number")


def _extract_numbered_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    text = text_or_empty()
    split_docs = docs.select(
        row_key(),
        F.col(path_col).cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("found"),
        text.alias("text"),
    ).withColumn("gaps", F.when(F.size("found") > 0, F.split("text", CANDIDATE)))

    def with_context(candidate: Column, index: Column) -> Column:
        gap = F.col("gaps")[index]
        next_gap = F.col("gaps")[index + 1]
        return F.struct(
            index.alias("number"),
            candidate.alias("candidate"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(CONTEXT)).alias("before"),
            F.left(next_gap, F.lit(CONTEXT)).alias("after"),
        )

    doc_window = Window.partitionBy("row_key", "path").orderBy("number")
    end = F.sum(F.col("gap") + F.length("candidate")).over(doc_window)
    # Include the previous candidate: the name in an assignment may be long enough to be one.
    before = F.concat(F.lag("candidate", 1, "").over(doc_window), "before")
    return (
        split_docs.select(
            "row_key", "path", F.inline(F.transform("found", with_context))
        )
        .repartition("row_key", "path")
        .distinct()
        .select(
            "row_key.doc_id",
            "path",
            (end - F.length("candidate")).alias("start"),
            end.alias("end"),
            "candidate",
            F.right(before, F.lit(CONTEXT)).alias("before"),
            "after",
            "row_key",
            "number",
        )
    )


def corpus_dictionary(docs: DataFrame, size: int = 4000) -> list[str]:
    """Return the top `size` lowercase 3-10 letter words by document frequency, in any language."""
    words = F.regexp_extract_all(
        text_or_empty(), F.lit("(?<![A-Za-z])[a-z]{3,10}+(?![a-z])"), 0
    )
    doc_freq = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in doc_freq.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the model's feature columns for a finding. Null fields are treated as empty strings."""
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def has_keyword(text: Column, keywords: str, suffix: str = "") -> Column:
        word_boundary = "(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
        return text.rlike(
            f"{word_boundary}(?i:{'|'.join(keywords.split())})(?![a-z]){suffix}"
        )

    unmatched_text = F.regexp_replace(F.lower(value), _build_trie_regex(dictionary), "")
    features = {
        "length": length,
        "transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_transitions": matches_per_char("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "digits": matches_per_char("[0-9]"),
        "capitals": matches_per_char("[A-Z]"),
        "separators": matches_per_char("[_/-]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))),
        "issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "dictionary_coverage": 1 - F.length(unmatched_text) / length,
        "sensitive_path": has_keyword(path, SENSITIVE_PATHS),
        "harmless_path": has_keyword(path, HARMLESS_PATHS),
        "assigned": before.rlike(r"[=:][ \t]*[\"']?\z"),
        "secret_name": has_keyword(before, SECRET_WORDS, r"[^A-Za-z]*\z"),
        "harmless_name": has_keyword(before, HARMLESS_WORDS, r"[^A-Za-z]*\z"),
        "secret_nearby": has_keyword(F.concat_ws(" ", before, after), SECRET_WORDS),
        "harmless_nearby": has_keyword(F.concat_ws(" ", before, after), HARMLESS_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a longest-match regex for the words, structured as a trie to limit backtracking."""
    sorted_words = sorted(set(words))
    branches = [
        re.escape(first_char) + _build_trie_regex(word[1:] for word in group)
        for first_char, group in groupby(
            filter(None, sorted_words), lambda word: word[0]
        )
    ]
    return (
        f"(?:{'|'.join(branches)}){'?' if '' in sorted_words else ''}"
        if branches
        else ""
    )


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    num_trees: int = 15,
    max_depth: int = 7,
    max_findings: int = 20_000,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on `find_candidates` output labelled with `is_secret`.

    Samples up to `max_findings` distinct findings by lowest hash, ignoring unlabelled rows. If the
    sample has a single class, the model always predicts that class; if it is empty, every candidate
    is treated as a secret. `dictionary` extends the built-in placeholder words.
    """
    words = tuple(sorted({*map(str.lower, dictionary), *PLACEHOLDER_WORDS.split()}))
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = findings.select("candidate", "before", "after", "path", label).dropna(
        subset="label"
    )
    sample = (
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    with Scratch(findings.sparkSession) as scratch:
        train_df, label_stats = scratch.stage_measured(
            sample.select(
                "label",
                F.array(*build_feature_columns(words).values()).alias("features"),
            ),
            least=F.coalesce(F.min("label"), F.lit(1.0)),
            most=F.coalesce(F.max("label"), F.lit(1.0)),
        )
        if label_stats["least"] == label_stats["most"]:
            return SecretForest(f"{label_stats['most']}D", words)
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.4",
            seed=seed,
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
    votes = " + ".join(_tree_to_sql(tree.toDebugString) for tree in model.trees)
    return SecretForest(f"({votes}) / {num_trees}", words)


def _tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string, which lists nodes in pre-order, to nested SQL IFs."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", debug_string)

    def parse_node() -> str:
        feature, threshold, prediction = next(nodes).groups()
        return (
            prediction
            or f"IF(f{feature} <= {threshold}D, {parse_node()}, {parse_node()})"
        )

    return parse_node()
