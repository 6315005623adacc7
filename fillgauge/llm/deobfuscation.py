"""Normalise leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

Each potentially obfuscated span is expanded into a lattice in which a character can be kept, replaced by a
letter it resembles, or deleted. Viterbi decoding finds the path that maximises the log probability under a
character trigram model of the corpus, minus the cost of its edits.
"""

import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.texts import map_texts, iter_text_blocks, text_or_empty

# Maps leetspeak digits and symbols to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
_SEPARATORS = " ._-"

# Edit costs, as negative log probabilities.
_SUBSTITUTION = 1.0
_DROPPED_SPACER = 0.5
_STRETCHED_LETTER = 0.5
_DOUBLED_LETTER = 5.0
# Costs of keeping a lookalike inside a word, a lookalike at a word boundary, or a separator between single letters.
_LITERAL_INSIDE = 16.0
_LITERAL_AT_EDGE = 7.0
_LITERAL_SPACER = 3.0

# Model alphabet: 0 for word separators, 1 to 26 for a to z, and the rest as buckets for other letters.
_NUM_SYMBOLS = 64
_FIRST_ACCENTED = 0xC0

_LETTER = r"[a-z\x{C0}-\x{1FFF}]"
_GLYPHS = r"a-z\x{C0}-\x{1FFF}0-9@$!|+*"
_TRIPLE_LETTER_PATTERN = "|".join(
    3 * letter for letter in string.ascii_lowercase + "àáâäçèéêíîñóôößúûü"
)
_SPACED_WORD_PATTERN = rf"(?:^|[^{_GLYPHS}])(?:[{_GLYPHS}][{_SEPARATORS}]){{2,}}[{_GLYPHS}]!*(?:$|[^{_GLYPHS}])"
_OBFUSCATED_WORD_PATTERN = rf"[{_GLYPHS}]*(?:{_LETTER}[0-9@$]|[0-9@$!|+*]{_LETTER}|{_TRIPLE_LETTER_PATTERN})[{_GLYPHS}]*"
_MARKER = "\x1f"


def _symbols(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to model symbol indices."""
    ascii_symbols = np.where(
        (code_points >= ord("a")) & (code_points <= ord("z")),
        code_points - ord("a") + 1,
        0,
    )
    return np.where(
        code_points >= _FIRST_ACCENTED,
        27 + code_points % (_NUM_SYMBOLS - 27),
        ascii_symbols,
    )


def _symbol_index(character: str) -> int:
    code_point = ord(character)
    return (
        27 + code_point % (_NUM_SYMBOLS - 27)
        if code_point >= _FIRST_ACCENTED
        else string.ascii_lowercase.find(character) + 1
    )


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate (replacement, cost) pairs for each character in a span."""
    word_positions = [
        pos
        for pos, character in enumerate(span)
        if character.isalnum() or character in "@$"
    ] or [0]
    for pos, character in enumerate(span):
        is_inside_word = word_positions[0] < pos < word_positions[-1]
        candidates = [(character, 0.0)]
        if character in _SEPARATORS and is_inside_word:
            candidates = [(character, _LITERAL_SPACER), ("", _DROPPED_SPACER)]
        elif character in LOOKALIKES and pos <= word_positions[-1]:
            literal_cost = _LITERAL_INSIDE if is_inside_word else _LITERAL_AT_EDGE
            candidates = [
                (character, literal_cost),
                *((letter, _SUBSTITUTION) for letter in LOOKALIKES[character]),
            ]
        if word_positions[0] < pos <= word_positions[-1] and character == span[pos - 1]:
            is_elongated = 3 * character in span[max(pos - 2, 0) : pos + 2]
            candidates.append(
                ("", _STRETCHED_LETTER if is_elongated else _DOUBLED_LETTER)
            )
        yield candidates


@dataclass(frozen=True)
class CharacterModel:
    """Character trigram model storing each symbol's log probability given the previous two in the same word."""

    log_probabilities: array

    def step(self, context: int, character: str) -> tuple[int, float]:
        """Return the next context and the log probability of ``character``. An empty string is a no-op."""
        symbol = _symbol_index(character) if character else 0
        if not character or not (symbol or context):
            return context, 0.0
        trigram_idx = context * _NUM_SYMBOLS + symbol
        return trigram_idx % _NUM_SYMBOLS**2 if symbol else 0, self.log_probabilities[
            trigram_idx
        ]

    def decode(self, span: str) -> str:
        """Viterbi-decode a lowercase span over the lattice from :func:`build_lattice`. Ties favour the literal text."""
        paths = {0: (0.0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for context, (score, path) in paths.items():
                for replacement, cost in candidates:
                    next_context, log_prob = self.step(context, replacement)
                    if (
                        next_context not in next_paths
                        or score + log_prob - cost > next_paths[next_context][0]
                    ):
                        next_paths[next_context] = score + log_prob - cost, (
                            path,
                            replacement,
                        )
            paths = next_paths
        best_context = max(
            paths, key=lambda context: paths[context][0] + self.step(context, " ")[1]
        )
        path, reversed_chars = paths[best_context][1], []
        while path:
            path, replacement = path
            reversed_chars.append(replacement)
        return "".join(reversed(reversed_chars))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode every potentially obfuscated span."""
        lowercased = pc.replace_substring(pc.utf8_lower(texts), _MARKER, " ")
        delimited = pc.replace_substring_regex(
            lowercased,
            f"{_SPACED_WORD_PATTERN}|{_OBFUSCATED_WORD_PATTERN}",
            rf"{_MARKER}\0{_MARKER}",
        )
        split_texts = [text.split(_MARKER) for text in delimited.to_pylist()]
        spans = {span for parts in split_texts for span in parts[1::2]}
        # Skip spans with no letters, since spaced-out digits are just a list of numbers.
        decoded = {
            span: self.decode(span) if any(map(str.isalpha, span)) else span
            for span in spans
        }
        for parts in split_texts:
            parts[1::2] = map(decoded.get, parts[1::2])
        return pa.array(map("".join, split_texts), pa.string())


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SYMBOLS**3, np.int64)
    symbol_lookup = _symbols(np.arange(0x110000, dtype=np.int32))
    for block in iter_text_blocks(batches, 1 << 18):
        text = " ".join([" ", *pc.utf8_lower(block["text"]).to_pylist(), ""])
        symbols = symbol_lookup.take(np.frombuffer(text.encode("utf-32-le"), np.int32))
        counts += np.bincount(
            (symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]) * _NUM_SYMBOLS + symbols[2:],
            None,
            len(counts),
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def train_character_model(documents_df: DataFrame) -> CharacterModel:
    """Train a character trigram model on each row's full ``text``, interpolated with lower-order n-grams.

    Nulls are treated as empty strings, and an empty corpus gives a uniform distribution. At most
    64 ** 3 counts are collected to the driver.
    """
    partial_counts_df = documents_df.select(text_or_empty().alias("text")).mapInArrow(
        _count_trigrams, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    trigrams = np.zeros((_NUM_SYMBOLS,) * 3)
    trigrams.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Reset the context at each word boundary, and count consecutive separators as one symbol.
    first_letter_counts = trigrams[:, 0, 1:].sum(axis=0)
    trigrams[:, 0], trigrams[0, 0, 1:] = 0, first_letter_counts
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        context_counts = counts.sum(axis=-1, keepdims=True)
        # Reserve a fixed weight for the lower-order model, since obfuscated words tend to be rare words.
        interpolation_weight = 0.9 * context_counts / (context_counts + 10)
        probabilities = (
            interpolation_weight * counts / np.maximum(context_counts, 1)
            + (1 - interpolation_weight) * probabilities
        )
    return CharacterModel(array("f", np.log(probabilities).ravel()))


def deobfuscate_text(model: CharacterModel) -> Column:
    """Return the full ``text`` column, lowercased and deobfuscated. Nulls are treated as empty strings."""
    return map_texts(model.restore, "string")
