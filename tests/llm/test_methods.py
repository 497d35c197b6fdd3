"""Tests for the algorithms behind the corpus operators. All texts and credentials are synthetic."""

import io
from collections import Counter

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from subtally.llm import attention, decontamination, language_model, toxicity, warc
from subtally.llm.alignment import pairs_within_edits, within_edits
from subtally.llm.forests import contracted_components
from subtally.llm.main_text import (
    select_content_elements,
    extract_texts_from_html,
    train_extractor,
)
from subtally.llm.mixing import plan_mixture
from subtally.llm.near_duplicates import OrderMinHash, cluster_near_duplicates
from subtally.llm.page_layouts import generate_annotated_layouts
from subtally.llm.repetition import evaluate_repetition, build_suffix_array
from subtally.llm.secret_scan import find_secret_spans
from subtally.llm.substrings import remove_repeated_passages
from subtally.llm.words import hash_words
from tests.llm.corpus import collect_row_counts, replace_every_nth_word, prose

SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


def create_text_df(spark, texts, id_column="doc_id"):
    return spark.createDataFrame(
        list(enumerate(texts)), f"{id_column} long, text string"
    ).coalesce(2)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(-2, 2))
def test_banded_alignment_matches_full_edit_distance(left, right, margin):
    distance = edit_distance(left, right)
    limit = max(0, distance + margin)
    assert within_edits(np.array(left, "u4"), np.array(right, "u4"), limit) == (
        distance <= limit
    )


@settings(deadline=None)
@given(st.lists(SEQUENCES, min_size=5, max_size=8), st.integers(-1, 1))
def test_batched_alignment_matches_full_edit_distance(sequences, margin):
    pairs = np.indices([len(sequences)] * 2).reshape(2, -1)
    distances = np.array(
        [edit_distance(sequences[i], sequences[j]) for i, j in pairs.T]
    )
    limits = np.maximum(distances + margin, 0)
    symbols = np.array(sum(sequences, []), "u4")
    sizes = np.array([len(s) for s in sequences])
    assert (
        pairs_within_edits(symbols, sizes, pairs, limits) == (distances <= limits)
    ).all()


def test_word_hashes_depend_on_every_byte_and_ignore_adjacent_words():
    words = [
        b"\0" * before + b"x" + b"\0" * after
        for before in range(40)
        for after in range(40)
    ]
    hashes, sizes = hash_words([b" ".join(words), b"", b"\t\n".join(reversed(words))])
    forward, backward = np.split(hashes, 2)
    assert sizes.tolist() == [1_600, 0, 1_600] and len(set(forward)) == 1_600
    assert (forward == backward[::-1]).all()


def test_connected_components_merge_across_edge_blocks(spark):
    edges_df = (
        spark.range(1, 12, numPartitions=1).where("id != 6").selectExpr("id", "id - 1")
    )
    expected = Counter((node, node // 6 * 6) for node in range(12) if node % 6)
    assert (
        collect_row_counts(contracted_components(edges_df, block_links=4), "*")
        == expected
    )


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 9]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    for a, b, n in zip(suffix_array, suffix_array[1:], lcp):
        assert (
            symbols[a : a + n] == symbols[b : b + n]
            and symbols[a + n] != symbols[b + n]
        )


def test_repetition_filter_rejects_long_or_high_coverage_repeats(spark):
    texts = [
        f"{prose(1, n)} {prose(2, gap)} {prose(1, n)}"
        for n, gap in [(9, 90), (20, 60), (201, 2000)]
    ]
    result_df = evaluate_repetition(create_text_df(spark, texts))
    expected = [(9, 18, False, True), (20, 40, False, False), (201, 402, False, False)]
    assert collect_row_counts(
        result_df, "longest_repeat", "n_covered", "base_failed", "kept"
    ) == Counter(expected)


def test_invalid_difference_cover_raises(docs):
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, cover=(0, 1, 2))


def test_toxicity_handles_obfuscation_exceptions_and_document_length(spark):
    texts = [
        "1D10T",
        "$tup​id!",
        "lоser",
        "ｍｏｒｏｎ",
        "a trash can",
        "oxymoron",
        f"idiot {prose(1, 999)}",
    ]
    scored_df = toxicity.score_toxicity(
        create_text_df(spark, texts), toxicity.Lexicon()
    )
    assert {row.doc_id for row in scored_df.collect() if row.score >= 0.5} == {
        0,
        1,
        2,
        3,
    }


def test_learned_lexicon_classifies_held_out_texts(spark):
    docs_df = create_text_df(
        spark, [prose(i, 60) + " grumph grumph" * (i % 6 == 0) for i in range(180)]
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") % 6 == 0).alias("toxic")).where(
        "doc_id < 120"
    )
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.learn_lexicon(docs_df, labels_df)
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 6 == 0) for row in scored_df.collect()
    )


def test_warc_files_are_valid_zstandard_and_seekable_by_record(spark, tmp_path):
    htmls = [prose(i, 100) for i in range(30)]
    pages_df = create_text_df(spark, htmls, "page_id").selectExpr(
        "page_id", "'u' AS url", "text AS html"
    )
    warc.write_archive(pages_df.coalesce(1), str(tmp_path), frame_bytes=3_000)
    [warc_path] = tmp_path.glob("*.warc.zst")
    source = io.BytesIO(warc_path.read_bytes())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(source, read_across_frames=True)
        .readall()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == 30 and all(
        html.encode() in decompressed for html in htmls
    )
    index_df = warc.read_index(spark, str(tmp_path)).where("frame = 3 AND offset > 0")
    records = warc.read_archive(spark, str(tmp_path), index_df).collect()
    assert 0 < len(records) < 4 and all(
        r.payload.decode() == htmls[r.page_id] for r in records
    )


def test_clusters_match_all_pairs_comparison_with_large_buckets(spark):
    template = prose(0, 100)
    texts = [f"{template} {prose(i, 40)}" for i in range(1, 25)]
    texts += [
        f"{template} {replace_every_nth_word(prose(i, 40), 30)}" for i in range(10, 25)
    ]
    texts.append(f"{prose(1, 40)} {template}")
    tokenized = [text.split() for text in texts]
    expected = Counter(
        (i, next(j for j, b in enumerate(tokenized) if edit_distance(a, b) <= 28))
        for i, a in enumerate(tokenized)
    )
    clusters_df = cluster_near_duplicates(
        create_text_df(spark, texts), OrderMinHash(minima=1, sketches=4, tile=8)
    )
    assert collect_row_counts(clusters_df, "doc_id", "class_id") == expected


def test_clusters_scattered_edits_when_bucket_contains_shorter_template(spark):
    template = prose(0, 100)
    texts = [f"{template} {prose(i, 40)}" for i in range(1, 13)]
    texts += [
        f"{template} {replace_every_nth_word(prose(i, 40), 5)}" for i in range(1, 13)
    ]
    # The template alone is the shortest text in the single bucket and has no near-duplicates.
    minhash = OrderMinHash(shingle=5, minima=1, sketches=1, tile=8, seed=2)
    clusters_df = cluster_near_duplicates(
        create_text_df(spark, [*texts, template]), minhash
    )
    assert collect_row_counts(clusters_df, "doc_id", "class_id") == Counter(
        [*((i, i % 12) for i in range(24)), (24, 24)]
    )


def test_default_sketches_find_near_duplicates_down_to_similarity_threshold(spark):
    cases = [
        (length, interval)
        for length in (5, 20, 200, 1_000)
        for interval in (4, 5, 7, 10, 20)
    ]
    originals = [prose(i, length) for i, (length, _) in enumerate(cases)]
    copies = [
        replace_every_nth_word(text, interval)
        for text, (_, interval) in zip(originals, cases)
    ]
    expected = Counter((i, i) for i in range(len(cases)))
    for i, (length, interval) in enumerate(cases):
        expected[
            len(cases) + i, i if 5 * (length // interval) <= length else len(cases) + i
        ] += 1
    clusters_df = cluster_near_duplicates(create_text_df(spark, originals + copies))
    assert collect_row_counts(clusters_df, "doc_id", "class_id") == expected


def test_proximity_search_allows_an_inserted_word(spark):
    index = decontamination.build_index(
        create_text_df(spark, ["x a b c d", "a b x c d", "a b x x x c d"])
    )
    items_df = create_text_df(spark, ["A b, c d", "never seen"], "item_id")
    for slop, expected in [(0, [(0, 1, 5)]), (1, [(0, 1, 5), (1, 0, 5)])]:
        matches_df = decontamination.search_index(
            index, items_df, slop=slop, block_bytes=20
        )
        assert collect_row_counts(matches_df, "doc_id", "start", "end") == Counter(
            expected
        )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source"
    )
    options = {"budget": 0.1, "quality": 1 + col("doc_id") % 2 * 8}
    plans = [
        collect_row_counts(
            plan_mixture(docs_df.repartition(n), **options), "doc_id", "copies"
        )
        for n in (1, 5)
    ]
    sampled_ids = [doc_id for doc_id, copies in plans[0] if copies]
    assert (
        plans[0] == plans[1]
        and len(sampled_ids) == 200
        and 160 < sum(i % 2 for i in sampled_ids) < 195
    )


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ('a = "Zk81-qPw"\nb = a\ndbPass = b + "7x!Lm"', ["Zk81-qPw", "7x!Lm"]),
        ('X=Zk81-qPw7x\nexport DB_PWD="${X}"', ["Zk81-qPw7x"]),
        ('{"auth": "Zk81-qPw7x!", "user": "Zk81-qPw7x!"}', ["Zk81-qPw7x!"]),
        ("db:\n  passphrase: Zk81-qPw7x\n", ["Zk81-qPw7x"]),
        (
            'password_file = "/etc/x/y1.txt"; pwd = "<your password>"; pwd = read_it()',
            [],
        ),
        ("The pass: extraordinary-things happen. password == 'Zk81-qPw7x'", []),
        ("The secret: extraordinary-things happen.", ["secret: extraordinary-things"]),
    ],
)
def test_secret_scan_flags_literals_that_flow_into_credential_variables(text, literals):
    assert [text[start:end] for _, start, end in find_secret_spans(text)] == literals


def test_attention_is_causal_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: 5 * v.astype(float)
        for k, v in attention.init_weights(5, 4, 6, 3, rng).items()
    }
    inputs = rng.integers(5, size=(3, 6))
    targets = rng.integers(4, size=(3, 6))
    log_probs = attention.log10_probabilities(weights, inputs, targets)
    edited_log_probs = attention.log10_probabilities(
        weights, np.c_[inputs[:, :4], 4 - inputs[:, 4:]], targets
    )
    assert edited_log_probs[:, :4] == pytest.approx(log_probs[:, :4])
    for name, gradient in attention.compute_gradients(
        weights, inputs, targets, targets >= 0
    ).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_log_probs = attention.log10_probabilities(
            weights | {name: weights[name] + delta}, inputs, targets
        )
        assert (log_probs - perturbed_log_probs).mean() * np.log(10) == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_model_uses_long_range_context_and_scores_texts_independently(spark):
    def generate_text(seed, endings):
        indices = np.random.default_rng(seed).integers(2, size=40)
        return " ".join(f"{('red', 'blue')[i]} and the {endings[i]}" for i in indices)

    train_df = create_text_df(
        spark, [generate_text(seed, ("cat", "dog")) for seed in range(60)]
    )
    model = language_model.train_language_model(
        train_df, language_model.SubwordTokenizer(), steps=500
    )
    held_out = [
        generate_text(99, ("cat", "dog")).encode(),
        b"",
        generate_text(99, ("dog", "cat")).encode(),
    ]
    sizes, scores = model.score(held_out)
    assert sizes.tolist() == [161, 1, 161] and scores[0] > scores[2] + 20
    assert scores == pytest.approx(
        [model.score([text])[1][0] for text in held_out], rel=1e-4
    )


def test_training_covers_full_corpus_regardless_of_step_count(spark):
    texts = ["red and the cat " * 200 + "blue " * (i % 16) for i in range(200)]
    tokenizer = language_model.SubwordTokenizer()
    model = language_model.train_language_model(
        create_text_df(spark, texts), tokenizer, steps=1
    )
    in_order_score, reordered_score = model.score(
        [b"red and the cat " * 20, b"cat the and red " * 20]
    )[1]
    assert in_order_score > reordered_score + 40
    assert (
        model.n_trained == tokenizer.encode([text.encode() for text in texts])[1].sum()
    )


def test_shards_cover_all_tokens_and_are_independent_of_partitioning(spark):
    texts = ["", *(prose(i, 10 * i) for i in range(30))]
    tokenizer = language_model.SubwordTokenizer()
    docs_df = create_text_df(spark, texts)
    options = {"steps": 1, "shard_bytes": 8_000}
    single_partition_model, multi_partition_model = (
        language_model.train_language_model(
            docs_df.repartition(n), tokenizer, **options
        )
        for n in (1, 3)
    )
    sizes, scores = single_partition_model.score([text.encode() for text in texts])
    assert single_partition_model.n_trained == sizes.sum() > options["shard_bytes"]
    assert (
        scores == multi_partition_model.score([text.encode() for text in texts])[1]
    ).all()


def test_content_selection_excludes_children_of_dropped_elements():
    keep_mask = select_content_elements([0, 0, 1, 0, 3], [0, -5, 2, -1, 3])
    assert keep_mask == [True, False, False, True, True]


def test_extracts_main_text_from_handwritten_layouts():
    body = f"<h1>Fish &amp; chips</h1><p>{prose(1, 50)}.<p>Two <b>bo</b>ld\n words,<br>then more."
    comments = (
        f"<div id='comments'><div class='comment'><p>{prose(2, 70)}.</p></div></div>"
    )
    htmls = [
        f"<title>T</title><header><h1>Site</h1></header><main><article>{body}</article>{comments}</main>"
        f"<aside><p>{prose(3, 30)}</p></aside><script>a='</p>'</script><footer>&copy; us</footer>",
        f"<div class='cookieNotice'>We use cookies.</div><div><a>Home</a> <a>News</a></div>"
        f"<div class='story'>{body}<div class='advert'>Buy now.</div><p hidden>x</p></div>{comments}"
        "<form><p>Your address, please.</p></form>",
    ]
    expected = f"Fish & chips\n{prose(1, 50)}.\nTwo bold words, then more."
    model = train_extractor(generate_annotated_layouts())
    assert (
        extract_texts_from_html([html.encode() for html in htmls], model)
        == [expected] * 2
    )
