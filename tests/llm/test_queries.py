"""Check each corpus query against a brute-force reference, using edge-case and empty inputs."""

import math
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from subtally.llm import queries
from subtally.session import run_concurrently
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    PAGES,
    collect_row_counts,
    prose,
    sha256,
    windows,
    words,
    write_tables,
)


def test_toxicity_flags_only_toxic_documents(spark, corpus):
    expected = Counter((doc_id, int(doc_id == 11)) for doc_id, _, _ in DOCUMENTS)
    assert (
        collect_row_counts(
            queries.toxicity_scores(spark, corpus), "doc_id", "predicted"
        )
        == expected
    )


def test_warc_revisit_records_reference_smallest_page_id(spark, corpus):
    expected = Counter(
        (page_id, len((html or "").encode()), sha256(html or ""))
        + (("revisit", 2) if page_id in (3, None) else ("response", None))
        for page_id, _, html in PAGES
    )
    result_df = queries.archived_pages(spark, corpus)
    assert collect_row_counts(result_df, *result_df.columns[:5]) == expected


def test_repeated_passages_match_sliding_window_reference(spark, corpus):
    ranked_docs = [
        (math.inf if i is None else i, i, words(text)) for i, text, _ in DOCUMENTS
    ]
    first_seen_rank, expected = {}, Counter()
    for rank, doc_id, tokens in sorted(ranked_docs, key=lambda row: row[0]):
        starts = [
            i
            for i, w in enumerate(windows(tokens, 50))
            if first_seen_rank.setdefault(w, rank) < rank
        ]
        removed_positions = {start + offset for start in starts for offset in range(50)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        expected[
            doc_id, len(tokens), len(removed_positions), sha256(deduplicated_text)
        ] += 1
    assert collect_row_counts(queries.repeated_passages(spark, corpus), "*") == expected


def test_base_scores_match_smoothed_unigram_model(spark, corpus):
    rows = [
        (
            i,
            i is not None and zlib.crc32(b"%d" % i) % 5 == 1,
            [*(t or "").encode().lower().split(), 0],
        )
        for i, t, _ in DOCUMENTS
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = Counter(
        (i, held_out, len(tokens), sum(t in counts for t in tokens), counts.total())
        + (
            round(
                sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens), 3
            ),
        )
        for i, held_out, tokens in rows
    )
    result = queries.language_model_scores(spark, corpus).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in result) == expected
    assert all(-math.inf < row.score < 0 for row in result)


def test_only_near_duplicates_are_clustered(spark, corpus):
    cluster_ids = {2: 1, 3: 1, 5: 4, None: 4}
    expected = Counter((i, cluster_ids.get(i, i)) for i, _, _ in DOCUMENTS)
    assert (
        collect_row_counts(queries.near_duplicates(spark, corpus), "doc_id", "class_id")
        == expected
    )


def test_repetition_counts_match_brute_force(spark, corpus):
    expected = Counter()
    for doc_id, text, _ in DOCUMENTS:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        trigram_counts = Counter(trigrams := windows(tokens, 3))
        num_repeated = len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        )
        num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        counts = (
            len(tokens),
            len("".join(tokens)),
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated,
        )
        expected[
            doc_id, *counts, len(tokens) < 50 or 2 * num_repeated > len(tokens)
        ] += 1
    result_df = queries.repetition_verdicts(spark, corpus)
    assert collect_row_counts(result_df, *result_df.columns[:7]) == expected


def test_mixture_meets_targets_from_iterative_budget_reallocation(spark, corpus):
    source_sizes = Counter()
    for _, text, source in DOCUMENTS:
        source_sizes[source] += len(words(text))
    weights = dict(zip(["Z", "a", "b", "c", "d", "é", None], [3, 1, 2] * 3))
    targets, remaining_budget = {}, 1.5 * source_sizes.total()
    while weights:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = {
            s: 2 * source_sizes[s]
            for s, share in shares.items()
            if share > 2 * source_sizes[s]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
        weights = {source: w for source, w in weights.items() if source not in targets}

    result = queries.source_mixture(spark, corpus).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (i, len(words(t))) for i, t, _ in DOCUMENTS
    )
    for source, target in targets.items():
        rows = [row for row in result if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.copies <= 2 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_secret_findings_use_code_point_offsets(spark, corpus):
    spans = "assign:2:31,hex:13:31,access:33:51"
    expected = Counter(
        (i, 1, 1, 1, sha256(spans), spans) if i == 10 else (i, 0, 0, 0, sha256(""), "")
        for i, _, _ in DOCUMENTS
    )
    assert collect_row_counts(queries.secret_findings(spark, corpus), "*") == expected


def test_benchmark_overlap_matches_brute_force(spark, corpus):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    expected = Counter()
    for doc_id, text, _ in DOCUMENTS:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in BENCHMARK:
            width = min(10, len(tokenize(item_text)))
            item_ngrams = set(windows(tokenize(item_text), width))
            for start, ngram in enumerate(windows(tokens, width)):
                if width and ngram in item_ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.add(str(item_id))
        digest = sha256(",".join(sorted(matched_item_ids)))
        expected[
            doc_id,
            len(tokens),
            len(matched_positions),
            len(matched_item_ids),
            digest,
            bool(matched_positions),
        ] += 1
    assert collect_row_counts(queries.benchmark_overlap(spark, corpus), "*") == expected


def test_page_texts_preserve_all_rows(spark, corpus):
    texts = {4: "", 5: "", 6: "Tiny.", 7: prose(701, 60_000)}
    expected = Counter(
        (i, len(texts.get(i, f"Title\n{prose(700, 40)}."))) for i, _, _ in PAGES
    )
    assert (
        collect_row_counts(queries.page_texts(spark, corpus), "page_id", "n_chars")
        == expected
    )


def test_pipeline_applies_every_stage(spark, corpus):
    result = corpus_pipeline.run(spark, corpus).collect()
    first_epoch = Counter(row.doc_id for row in result if row.epoch == 1 and row.text)
    assert first_epoch == Counter([4, 4, 6, 7, 8, 10, 12, 13, *range(100, 140)])
    assert all(
        '[SECRET]" [SECRET] token' in row.text for row in result if row.doc_id == 10
    )
    assert {(row.row, row.size, row.epoch) for row in result} == {
        ("extra", "extra", e) for e in (1, 2)
    }


def test_empty_tables_return_empty_results(spark, tmp_path):
    all_queries = [
        queries.toxicity_scores,
        queries.archived_pages,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.repetition_verdicts,
        queries.source_mixture,
        queries.secret_findings,
        queries.benchmark_overlap,
        queries.page_texts,
        corpus_pipeline.run,
    ]
    data_dir = write_tables(tmp_path)
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, data_dir).collect(), all_queries
        )
    )
