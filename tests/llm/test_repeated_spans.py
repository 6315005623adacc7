import os
import random
import re

import pyarrow as pa
import pytest

from fillgauge.llm.arrays import KeyIndex
from fillgauge.llm.fragments import FragmentSplitter
from fillgauge.llm.repeated_spans import remove_repeated_spans
from fillgauge.llm.suffix_arrays import build_plcp_array, build_suffix_array
from fillgauge.llm.texts import PackedBytes
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows


def brute_force_remove_spans(texts, window_size):
    """Compute the expected output rows using a set of all byte windows from earlier documents."""
    seen_windows, rows = set(), []
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        windows, removal_mask = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + window_size] = b"x" * window_size
        seen_windows.update(windows)
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return rows


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = random.Random(5)
    fibonacci_words = [b"a", b"ab"]
    while len(fibonacci_words[-1]) < 900:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    alphabets = [b"\0", b"\0\xff", b"abc", bytes(range(256))]
    cases = [
        bytes(rng.choices(rng.choice(alphabets), k=rng.randint(0, 70)))
        * rng.randint(1, 4)
        for _ in range(300)
    ]
    for data in [
        *cases,
        *fibonacci_words,
        bytes(range(256)),
        bytes(range(255, -1, -1)),
        generate_text(rng, 1500).encode(),
    ]:
        shard, expected = PackedBytes.of(pa.array([data])), sorted(
            range(len(data)), key=lambda start: data[start:]
        )
        suffix_array = build_suffix_array(shard)
        assert suffix_array.tolist() == expected
        expected_lcp = [
            len(os.path.commonprefix([data[a:], data[b:]]))
            for a, b in zip([len(data), *expected], expected)
        ]
        assert (
            build_plcp_array(shard, suffix_array)[suffix_array].tolist() == expected_lcp
        )


def test_each_window_is_in_one_fragment_and_equal_windows_share_a_routing_key():
    rng = random.Random(6)
    passage = generate_text(rng, 40)
    texts = [
        generate_text(rng, 9) + passage,
        passage + generate_text(rng, 9),
        "a" * 200,
        "short",
        "b" * 50,
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    default_splitter = FragmentSplitter(50, 12)
    every_other_route = pa.concat_tables(default_splitter.cut(batch))[
        "route"
    ].to_numpy()[::2]
    for splitter in (
        default_splitter,
        FragmentSplitter(50, 12, KeyIndex(every_other_route)),
    ):
        route_by_window, window_positions = {}, []
        for fragment in pa.concat_tables(splitter.cut(batch)).to_pylist():
            for offset in range(fragment["length"] - 49):
                assert (
                    route_by_window.setdefault(
                        fragment["bytes"][offset : offset + 50], fragment["route"]
                    )
                    == fragment["route"]
                )
                window_positions.append(
                    (fragment["doc_id"], fragment["start"] + offset)
                )
        assert sorted(window_positions) == [
            (doc_id, start)
            for doc_id, text in enumerate(texts)
            for start in range(len(text.encode()) - 49)
        ]


@pytest.mark.parametrize(
    "size, shard_bytes, fan_out",
    [
        (50, 8 << 20, 2),
        (50, 6000, 99),
        (50, 6000, 3),
        (21, 9999, 2),
        (7, 9999, 9),
        (1, 9999, 9),
    ],
)
def test_removal_matches_brute_force_regardless_of_sharding(
    spark, size, shard_bytes, fan_out
):
    rng = random.Random(size)
    source = generate_text(rng, 300)
    common_line = generate_text(rng, 12)
    texts = [None, "", "é" * 80, "aé" * 60, "é" * 24 + "ж", "é" * 26]
    for i in range(90):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([size - 1, size, size + 1, 150])]
        texts.append(
            generate_text(rng, 5)
            + excerpt
            + common_line * (i % 3)
            + generate_text(rng, 5)
        )
    texts += texts[10:15]
    corpus = make_documents_df(spark, texts, partitions=7)
    result = remove_repeated_spans(
        corpus, size, shard_bytes=shard_bytes, fan_out=fan_out
    )
    assert collect_sorted_rows(result) == brute_force_remove_spans(texts, size)


def test_duplicates_from_many_partitions_do_not_overload_a_shard(spark):
    texts = ["z" * 400] * 12
    result = remove_repeated_spans(
        make_documents_df(spark, texts, partitions=12), shard_bytes=2000
    )
    assert collect_sorted_rows(result) == brute_force_remove_spans(texts, 50)


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 40_000)
    texts = [
        long_text,
        long_text[60_000:70_000] + "#" + long_text[-55:],
        "#" + long_text,
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts))
    ) == brute_force_remove_spans(texts, 50)


def test_only_smaller_ids_cause_removal_and_matches_do_not_cross_document_boundaries(
    spark,
):
    first = "abcdefghijklmnopqrstuvwxyz0123"
    second = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    rows = [
        (1, first),
        (2, second),
        (3, (first + second) * 2),
        (3, (first + second) * 2),
        (None, first + second),
    ]
    rows += [(2**62, "q" * 50), (-(2**62), "q" * 60)]
    result = remove_repeated_spans(make_df(spark, "doc_id bigint, text string", rows))
    assert collect_sorted_rows(
        result.filter("size(removed) > 0"), "doc_id", "kept"
    ) == [(2**62, b"")]
    assert result.count() == len(rows)
