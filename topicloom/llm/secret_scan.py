"""Credential detection: a high-recall regex finds candidates, and a random forest filters out false positives.

Features cover a candidate's length, character transitions and dictionary coverage, and the words in its path and
surrounding text. There is no fixed keyword list: each word is hashed and target-encoded as the fraction of secrets
among the labelled findings that contain it in the same context field.

Only built-in DataFrame functions are used, so no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.documents import deduplicate_by_id
from topicloom.llm.forest import RandomForest, fit_random_forest
from topicloom.session import reliable_checkpoint, get_parallelism

MAX_FINDINGS = 20_000
CONTEXT_CHARS = 48

# Matches a private key block, a long run of characters typical of keys, or a shorter value in an assignment.
# Trailing equals signs are treated as padding unless a value follows them.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    r"""|(?<=[=:] ?["']?)(?!//)[\w+/!#$%*.~-]{7,}[\w+/!#$%*~-]"""
    r"|[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}"
    r""")(?:={1,2}+(?!["']?[\w+/-]))?"""
)

# Key prefixes used by well-known issuers.
_ISSUER_PREFIXES = r"^(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|AIza|eyJ|-----BEGIN)"
_CHAR_CLASS_RUN_PATTERN = r"[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"
_NGRAM_PATTERN = r"(?=([a-z]{4}))"
_NAME_PARTS = r"[A-Z]?[a-z]++|[A-Z]+(?![a-z])"
_CONTEXT_FIELDS = ("head", "name", "before", "after", "path")
_LEVELS = 10
_TERM_BUCKETS = 1 << 18
_POSSIBLE_NGRAMS = 26**4
_SMOOTHING_COUNT = 4
_BOTH_FOLDS = 2


@dataclass(frozen=True)
class SecretScanner:
    """A fitted ``forest`` and its ``terms`` lookup table of dictionary n-grams and target-encoded word hashes."""

    forest: RandomForest
    terms: DataFrame

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return one row per candidate whose ``probability`` of being a secret is at least ``threshold``.

        Rows contain ``doc_id``, zero-based ``start`` and ``length`` in characters, the probability, and a ``hint`` with
        only the first three characters of the secret. ``path_col`` names the column holding each text's location.

        Texts are never truncated. Null and empty texts have no findings, and a null path is treated as empty. Null and
        duplicate ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
        """
        key_expr = "struct(doc_id, start, length(candidate) AS length, left(candidate, 3) AS hint) AS key"
        scored = reliable_checkpoint(
            self.judge(find_candidates(docs, path_col).selectExpr("*", key_expr))
        )
        return scored.filter(f"probability >= {threshold}").select(
            "key.*", "probability"
        )

    def judge(self, findings: DataFrame) -> DataFrame:
        """Predict a ``probability`` per unique ``key`` from ``candidate``, ``before``, ``after`` and ``path``."""
        features = _with_features(
            findings.withColumn("half", F.lit(_BOTH_FOLDS)), self.terms
        )
        repartitioned = features.repartition(get_parallelism(findings.sparkSession))
        return repartitioned.select(
            "key", self.forest.probability(F.col("features")).alias("probability")
        )


def fit_secret_scanner(
    findings: DataFrame, words: DataFrame, max_findings: int = MAX_FINDINGS
) -> SecretScanner:
    """Fit a scanner on findings with ``candidate``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    ``words`` is a dictionary table with a ``count`` per ``word``, such as the output of ``count_corpus_words``. At most
    ``max_findings`` distinct findings are sampled by hash, ignoring those with a null candidate or label. With no
    training data, every candidate has probability 0.5, so none is filtered out at the default threshold.
    """
    columns = ("candidate", "before", "after", "path", "is_secret")
    labelled = (
        findings.select(*columns).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    keyed = labelled.withColumn(
        "key", F.struct(F.xxhash64(*columns).alias("lot"), "is_secret")
    )
    sampled = reliable_checkpoint(
        keyed.orderBy("key")
        .limit(max_findings)
        .withColumn("half", F.expr("int(key.lot & 1)"))
    )
    terms = reliable_checkpoint(
        _dictionary_ngrams(words).union(_out_of_fold_target_encoding(sampled))
    )
    examples = _with_features(sampled, terms).selectExpr(
        "features", "boolean(key.is_secret) AS label"
    )
    return SecretScanner(fit_random_forest(examples), terms)


def count_corpus_words(docs: DataFrame) -> DataFrame:
    """Return each lowercase ``word`` of 4 to 12 letters in the corpus with its ``count``."""
    words = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(r" ([a-z]{4,12}+)(?![\w+/-])")
    )
    return docs.select(F.explode(words).alias("word")).groupBy("word").count()


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return ``doc_id``, ``start``, ``candidate``, context and ``path`` for each ``CANDIDATE_PATTERN`` match."""
    texts = deduplicate_by_id(docs).select(
        "doc_id",
        F.col(path_col).cast("string").alias("path"),
        F.col("text").cast("string"),
    )
    split_texts = texts.select(
        "*", F.explode(F.array(F.split("text", CANDIDATE_PATTERN))).alias("gaps")
    )
    matches = F.posexplode(
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    ).alias("at", "candidate")
    candidates = split_texts.filter("size(gaps) > 1").select(
        "doc_id", "path", "gaps", matches
    )
    with_context = candidates.selectExpr(
        "* EXCEPT (gaps)",
        "length(gaps[at]) + length(candidate) AS advance",
        f"right(gaps[at], {CONTEXT_CHARS}) AS before",
        f"left(gaps[at + 1], {CONTEXT_CHARS}) AS after",
    )
    window_clause = "OVER (PARTITION BY doc_id ORDER BY at)"
    # A long identifier matches as a candidate itself, but is also context for the value that follows it.
    previous_context = (
        f"lag(right(concat(before, candidate), {CONTEXT_CHARS}), 1, '') {window_clause}"
    )
    return with_context.selectExpr(
        "doc_id",
        f"sum(advance) {window_clause} - length(candidate) AS start",
        "candidate",
        f"right(concat({previous_context}, before), {CONTEXT_CHARS}) AS before",
        "after",
        "path",
    )


def _dictionary_ngrams(words: DataFrame) -> DataFrame:
    """Return a term for each character 4-gram that is more frequent in ``words`` than in uniformly random letters."""
    ngrams = words.select(
        F.explode(F.regexp_extract_all(F.lower("word"), F.lit(_NGRAM_PATTERN))).alias(
            "term"
        ),
        "count",
    )
    counts = reliable_checkpoint(
        ngrams.groupBy("term").agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") > total / _POSSIBLE_NGRAMS).selectExpr(
        "term", "1 AS level"
    )


def _out_of_fold_target_encoding(labelled: DataFrame) -> DataFrame:
    """For each word hash and fold, return the other fold's smoothed secret rate, quantised as ``level``.

    This prevents a finding's label from leaking into its features, so the forest learns how reliable the encoding is.
    """
    occurrences = labelled.select(
        "half",
        "is_secret",
        F.explode(F.flatten(F.array(*_word_buckets()))).alias("bucket"),
    )
    by_fold = occurrences.selectExpr(
        "bucket", "is_secret", f"explode(array(1 - half, {_BOTH_FOLDS})) AS reader"
    )
    secret_rate = f"(count_if(boolean(is_secret)) + {_SMOOTHING_COUNT / 2}D) / (count(*) + {_SMOOTHING_COUNT})"
    level = F.expr(f"int(round({_LEVELS} * {secret_rate})) AS level")
    return by_fold.groupBy(F.expr("concat(bucket, '/', reader) AS term")).agg(level)


def _word_buckets() -> list[Column]:
    """Return distinct word hash buckets per context field. ``dbPass`` splits into two words; the last is its head."""
    before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("before", "after", "path")
    )
    identifier = F.regexp_extract(
        F.right(before, F.lit(CONTEXT_CHARS)), r"([\w-]++)\W*+$", 1
    )
    words = [
        F.regexp_extract_all(text, F.lit(_NAME_PARTS), 0)
        for text in (identifier, before, after, path)
    ]

    def hash_words(field: str, field_words: Column) -> Column:
        return F.transform(
            field_words,
            lambda word: F.pmod(
                F.hash(F.lit(field), F.lower(word)), F.lit(_TERM_BUCKETS)
            ),
        )

    return [
        F.array_distinct(hash_words(*pair))
        for pair in zip(_CONTEXT_FIELDS, [F.slice(F.reverse(words[0]), 1, 1), *words])
    ]


def _with_features(findings: DataFrame, terms: DataFrame) -> DataFrame:
    """Build ``features`` per ``key``: lexical features, dictionary coverage, and min/max encoding per context field."""
    candidate = F.col("candidate")
    length = F.greatest(F.length("candidate"), F.lit(1))

    def quantise_match_rate(pattern: str) -> Column:
        return F.ceil(_LEVELS * F.regexp_count(candidate, F.lit(pattern)) / length)

    lexical_features = [
        F.least(F.floor(3 * F.log2(length)), F.lit(24)),
        *(
            quantise_match_rate(pattern)
            for pattern in (
                _CHAR_CLASS_RUN_PATTERN,
                "[0-9]",
                "[A-Z]",
                r"[_/.-]",
                r"(.)(?=\1)",
            )
        ),
        *(
            candidate.rlike(pattern)
            for pattern in (_ISSUER_PREFIXES, r"^[0-9a-fA-F]++$")
        ),
        F.coalesce("before", F.lit("")).rlike(r"""[=:] ?["']?$"""),
        F.coalesce("after", F.lit("")).startswith("@"),
    ]
    word_terms = (
        F.transform(buckets, lambda bucket: F.concat_ws("/", bucket, "half"))
        for buckets in _word_buckets()
    )
    base_features = findings.select(
        "key",
        F.array(*(feature.cast("int") for feature in lexical_features)).alias("own"),
        F.greatest(length - 3, F.lit(1)).alias("grams"),
        F.array(
            F.regexp_extract_all(F.lower(candidate), F.lit(_NGRAM_PATTERN)), *word_terms
        ).alias("lists"),
    )
    exploded = base_features.selectExpr(
        "* EXCEPT (lists)", "posexplode(lists) AS (place, list)"
    )
    # Safe to broadcast: the number of n-grams and hash buckets is bounded regardless of corpus size.
    joined = exploded.selectExpr("* EXCEPT (list)", "explode_outer(list) AS term").join(
        F.broadcast(terms), "term", "left"
    )
    coverage = f"int(ceil({_LEVELS} * count(if(place = 0, level, NULL)) / max(grams)))"
    min_max_levels = (
        f"ifnull({agg_func}(if(place = {field_index}, level, NULL)), {_LEVELS // 2})"
        for field_index in range(1, len(_CONTEXT_FIELDS) + 1)
        for agg_func in ("min", "max")
    )
    features = F.expr(
        f"concat(own, array({', '.join([coverage, *min_max_levels])})) AS features"
    )
    return joined.groupBy("key", "own").agg(features).drop("own")
