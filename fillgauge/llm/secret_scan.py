"""Detect and redact credentials using only built-in SQL functions.

Regex patterns detect secrets with a known format. The rest are detected by two character-level, first-order
Markov models, one of random strings and one of ordinary identifiers: a long token is a secret if its
log-likelihood ratio strongly favours the random model. Scanning is row-wise and needs no shuffle.
"""

import json
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    from_json,
    get,
    initcap,
    inline,
    left,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fillgauge.llm.sampling import bounded_sample

RANDOM_KIND = "random"
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for one kind of secret.

    Matches are leftmost and non-overlapping. ``group`` captures the secret and must end where the match ends.
    """

    kind: str
    regex: str
    min_length: int
    group: int = 0


# Known secret formats: values assigned to sensitive names, cloud access key ids and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32),
)
_SECRET_KINDS = [*(pattern.kind for pattern in SECRET_PATTERNS), RANDOM_KIND]

# Tokens use the standard and URL-safe Base64 alphabets, whose code points lie between "+" and "z".
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ALPHABET_SIZE = 66
_CODE_POINTS = range(ord("+"), ord("z") + 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one sum at a time would take quadratic time."""

    def add_shifted(sums: Column, level: Column) -> Column:
        shift = F.pow(2, level).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - shift), lit(0))
        )

    levels = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(levels, numbers, add_shifted)


def _transition_indices(token: Column) -> Column:
    """Map each character bigram to its index in a flattened transition matrix over ``_CODE_POINTS``."""

    def to_indices(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, prev_idx: codes[prev_idx] * len(_CODE_POINTS) + code,
        )

    return _let(
        transform(
            split(token, ""), lambda character: F.ascii(character) - _CODE_POINTS.start
        ),
        to_indices,
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Natural-log likelihood ratios (random string versus ordinary identifier) for each character bigram.

    A token is a secret if it has at least ``min_length`` characters and its log ratios sum to at least ``min_log_ratio``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_log_ratio: float = 12.0

    def log_ratio(self, token: Column) -> Column:
        """Compute the log-likelihood ratio of a token of Base64 characters."""
        lookup_table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda total, transition: total + lookup_table[transition],
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both Markov models on all rows of ``sample`` (a string) and ``is_random`` (its label).

    Rows containing a null are ignored, and duplicate rows are all counted. With no samples, every likelihood
    ratio is 1 and the model detects nothing. Only the bigram counts are collected to the driver.
    """
    tokens = explode(
        regexp_extract_all("sample", lit(f"{_TOKEN_CHARACTER}+"), 0)
    ).alias("token")
    transitions = samples.select("is_random", tokens).select(
        "is_random", explode(_transition_indices(col("token")))
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // len(_CODE_POINTS)] += count

    def estimate_probability(is_random: bool, transition: int) -> float:
        context_count = totals[is_random, transition // len(_CODE_POINTS)]
        return (counts[is_random, transition] + smoothing) / (
            context_count + smoothing * _ALPHABET_SIZE
        )

    ratios = (
        estimate_probability(True, transition) / estimate_probability(False, transition)
        for transition in range(len(_CODE_POINTS) ** 2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 1000
) -> DataFrame:
    """Generate synthetic training rows from at most ``max_documents`` texts of a corpus with no labelled secrets.

    Each three-word phrase yields an ordinary identifier in a common naming convention, and its digest
    yields a random string in a common key encoding.
    """
    texts = bounded_sample(documents.select("text"), max_documents, "text").repartition(
        "text"
    )
    phrase = explode(
        regexp_extract_all(
            lower("text"), lit(r"\b\p{L}{1,30} \p{L}{1,30} \p{L}{1,30}\b"), 0
        )
    )
    words = col("words")
    digest = sha2("words", 256)
    number = pmod(xxhash64(digest), 2100).cast("string")
    base64 = F.base64(unhex(digest))

    def join_words(text: Column, separator: str) -> Column:
        return replace(text, lit(" "), lit(separator))

    def choose_sample(is_random: bool, *variants: Column) -> Column:
        variant = array(*variants)[pmod(xxhash64(words), len(variants))]
        return struct(variant.alias("sample"), lit(is_random).alias("is_random"))

    identifier_sample = choose_sample(
        False,
        *[join_words(words, separator) for separator in ("", "_", "-", "/")],
        join_words(upper(words), ""),
        join_words(upper(words), "_"),
        join_words(initcap(words), ""),
        concat(join_words(initcap(words), ""), number),
        concat_ws("-", join_words(words, "-"), number, reverse(number)),
    )
    random_sample = choose_sample(
        True,
        base64,
        translate(base64, "+/", "-_"),
        upper(base64),
        lower(base64),
        upper(digest),
    )
    return texts.select(phrase.alias("words")).select(
        inline(array(identifier_sample, random_sample))
    )


def _find_pattern_spans(
    text: Column,
    pattern: SecretPattern,
    whole_matches: bool,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Find the spans matching one pattern. End offsets are the cumulative sum of gap and match lengths."""

    def get_span_length(match: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        meets_min_length = F.length(secret) >= pattern.min_length
        return when(
            meets_min_length & predicate(secret) if predicate else meets_min_length,
            F.length(match if whole_matches else secret),
        )

    def build_span(end: Column, length: Column) -> Column:
        rank = lit(_SECRET_KINDS.index(pattern.kind))
        return when(
            length > 0,
            struct((end - length).alias("start"), rank.alias("rank"), end.alias("end")),
        )

    def locate_spans(matches: Column, lengths: Column) -> Column:
        offset_deltas = zip_with(
            split(text, pattern.regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = array_compact(
            zip_with(_let(offset_deltas, _prefix_sums), lengths, build_span)
        )
        return when(array_max(lengths) > 0, spans).otherwise(array())

    return _let(
        regexp_extract_all(text, lit(pattern.regex), 0),
        lambda matches: _let(
            transform(matches, get_span_length),
            lambda lengths: locate_spans(matches, lengths),
        ),
    )


def find_secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return the secrets in a text as (``kind``, ``start``, ``end``) structs, sorted by start and then kind.

    Offsets are 0-based code point positions, end exclusive. Spans of different kinds may overlap, but a
    ``random`` span is dropped if the preceding span contains it. A null text has no spans.

    By default an assignment's span covers only its value, as redaction requires. With ``whole_matches`` it
    starts at the variable name, so that reports show which variable was assigned.
    """
    text = coalesce(text, lit(""))
    token_regex = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}"
    token_pattern = SecretPattern(RANDOM_KIND, token_regex, model.min_length)
    random_spans = _find_pattern_spans(
        text,
        token_pattern,
        whole_matches,
        lambda token: model.log_ratio(token) >= model.min_log_ratio,
    )
    all_spans = sort_array(
        concat(
            *[
                _find_pattern_spans(text, pattern, whole_matches)
                for pattern in SECRET_PATTERNS
            ],
            random_spans,
        )
    )

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["rank"] < len(SECRET_PATTERNS))
                | (i == 0)
                | (get(spans, i - 1)["end"] < span["end"])
            )

        return F.filter(spans, should_keep)

    def label_span(span: Column) -> Column:
        kind = lit(_SECRET_KINDS)[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(_let(all_spans, drop_redundant_spans), label_span)


def scan_secrets(
    documents: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column by applying :func:`find_secret_spans` to the full ``text`` of each row.

    Null and empty texts get an empty array. All rows are preserved, including duplicates, and other columns
    pass through, except that an existing ``secrets`` column is overwritten.
    """
    # A generator is evaluated once per row, whereas a plain expression could be inlined into each downstream use.
    return documents.withColumn(
        "secrets", explode(array(find_secret_spans(col("text"), model, whole_matches)))
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the spans with ``placeholder``.

    With starts and ends sorted independently, the text to keep lies between each end and the next start.
    """

    def redact_remainder(utf32_bytes: Column) -> Column:
        def build_segment(end: Column, i: Column) -> Column:
            next_start = coalesce(4 * get(spans, i + 1)["start"], F.length(utf32_bytes))
            gap = substring(utf32_bytes, 4 * end + 1, next_start - 4 * end)
            return when(
                next_start >= 4 * end,
                decode(concat(encode(lit(placeholder), "UTF-32"), gap), "UTF-32"),
            )

        return array_join(transform(sort_array(spans["end"]), build_segment), "")

    # UTF-32 is fixed-width, so offset lookups are O(1). A string would be rescanned from the start for each one.
    redacted = concat(
        left(text, spans[0]["start"]), _let(encode(text, "UTF-32"), redact_remainder)
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Texts that are null, empty or free of secrets are unchanged.
    """
    text = col("text")
    redacted = _let(
        find_secret_spans(text, model),
        lambda spans: _redact_spans(text, spans, placeholder),
    )
    return documents.withColumn("text", explode(array(redacted)))
