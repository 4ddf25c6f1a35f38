"""Tests for the corpus jobs and pipeline on sample data, synthetic cases and empty tables."""

import hashlib
import os
import re
import zlib
from itertools import compress

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import (
    append_input_file,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_input,
    get_sample_data_dir,
)
from tidecast.llm import jobs, jobs_sql
from tidecast.llm.corpus import SCHEMAS
from tidecast.llm.mixing import in_training_order

SAMPLE_SCALE = "sf0.001"


def read_sample_texts(table_name: str = "documents") -> dict[int, str]:
    table = read_input(get_sample_data_dir(SAMPLE_SCALE), table_name)
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def write_tables(data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        append_input_file(
            data_dir, name, make_arrow_table(rows_by_table.get(name, []), schema)
        )
    return str(data_dir)


def expected_token_report(texts: list[tuple[int, str]]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    report, start = [], 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        report.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    return report


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP),
        (jobs.warc_round_trip, jobs_sql.WARC_ROUND_TRIP),
    ],
    ids=["substring_dedup", "warc_round_trip"],
)
def test_results_match_sql(spark, job, sql):
    assert_matches_sql(
        job(spark, get_sample_data_dir(SAMPLE_SCALE)),
        sql,
        get_sample_data_dir(SAMPLE_SCALE),
    )


def test_token_id_output(spark):
    assert_same_rows(
        jobs.token_id_output(spark, get_sample_data_dir(SAMPLE_SCALE)),
        expected_token_report(sorted(read_sample_texts().items())),
    )


def test_suffix_array_dedup(spark):
    bytes_by_id = {
        doc_id: text.encode() for doc_id, text in read_sample_texts().items()
    }
    expected = []
    for doc_id, mask in brute_force.compute_repeat_masks(bytes_by_id, 100).items():
        digest = hashlib.sha256(
            bytes(compress(bytes_by_id[doc_id], np.logical_not(mask)))
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(brute_force.find_marked_spans(mask)),
                digest,
            )
        )
    assert_same_rows(
        jobs.suffix_array_dedup(spark, get_sample_data_dir(SAMPLE_SCALE)), expected
    )


def test_simhash_near_dedup(spark):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in read_sample_texts().items()
    }
    groups = brute_force.label_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        jobs.simhash_near_dedup(spark, get_sample_data_dir(SAMPLE_SCALE)), expected
    )


def test_benchmark_decontamination(spark):
    benchmark_items = read_sample_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in read_sample_texts().items()
    ]
    assert_same_rows(
        jobs.benchmark_decontamination(spark, get_sample_data_dir(SAMPLE_SCALE)).drop(
            "matches"
        ),
        expected,
    )


def test_pii_pseudonyms_replaces_only_pii(spark):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    texts = read_sample_texts()
    result = jobs.pii_pseudonyms(
        spark, get_sample_data_dir(SAMPLE_SCALE), "made-up secret"
    ).collect()
    assert sum(row.n_replaced for row in result) > 5
    for row in result:
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
        for before, after in zip(
            pii_pattern.findall(texts[row.doc_id]), pii_pattern.findall(row.text)
        ):
            is_pii = not before.isdigit() or brute_force.passes_luhn(before)
            assert (after != before) == is_pii


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    labels = read_input(get_sample_data_dir("sf0.1"), "labels").to_pandas()
    scored = jobs.toxicity_scores(spark, get_sample_data_dir("sf0.1")).toPandas()
    assert scored["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]].merge(labels)
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_positives >= 0.9 * held_out["toxic"].sum()
        and true_positives >= 0.9 * held_out["predicted"].sum()
    )


def test_quality_filter_agrees_with_labels(spark):
    labels = read_input(get_sample_data_dir(), "labels").to_pandas()
    keep_rate = (
        jobs.quality_outliers(spark, get_sample_data_dir())
        .toPandas()
        .merge(labels)
        .groupby("quality")["kept"]
        .mean()
    )
    assert keep_rate[1] > 0.9 and keep_rate[0] < 0.2


@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.suffix_array_dedup,
        jobs.quality_outliers,
        jobs.warc_round_trip,
        jobs.pii_pseudonyms,
        jobs.benchmark_decontamination,
        jobs.simhash_near_dedup,
        jobs.token_id_output,
        jobs.toxicity_scores,
        jobs.source_mixing,
        jobs.embedding_neighbours,
        jobs.embedding_recall,
        jobs.repaired_conversations,
        jobs.cross_tokenizer_alignment,
        jobs.aligned_token_spans,
        jobs.token_translations,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, workspace):
    # The toxic text is synthetic test data.
    labelled_rows = [
        (1000 + i, generate_text(1000 + i, 80) + " idiot" * (i % 5 == 0))
        for i in range(100)
    ]
    benchmark_item = generate_text(2000, 30)
    injected_rows = [
        (2001, f"{generate_text(2001, 80)} 1d10t"),
        (2002, labelled_rows[1][1]),
        (2003, f"{generate_text(2003, 50)} {benchmark_item}"),
    ]
    rows = [
        (*row, None, ("a", "b", None)[(row[0] or 0) % 3])
        for row in labelled_rows + injected_rows + make_edge_case_rows()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[(*row, None) for row in rows],
        labels=[(doc_id, 1, int("idiot" in text)) for doc_id, text in labelled_rows],
        benchmark=[(1, benchmark_item)],
    )

    docs_df = documents(spark, rows)
    results = [docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == documents(spark, []).columns
        docs_df = (workspace / name).store(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    input_ids, non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, _ = (
        {row.doc_id for row in result} for result in results
    )
    assert input_ids - non_toxic_ids == {*range(1000, 1100, 5), 2001}
    assert non_toxic_ids - deduplicated_ids == {
        None,
        9,
        10,
        1 << 40,
        *range(101, 130),
        2002,
    }
    assert deduplicated_ids - decontaminated_ids == {2003}
    assert mixed_ids <= decontaminated_ids
    texts = {row.doc_id: row.text for row in results[3]}
    mix_plan = jobs.build_standard_mix(
        (workspace / "benchmark_decontamination").load()
    ).documents.collect()
    assert (
        abs(
            sum(row.taken for row in mix_plan)
            - 1.5 * sum(len(split_words(row.text)) for row in results[3])
        )
        <= 1.5
    )
    sampled_ids = (
        row.doc_id
        for row in mix_plan
        for _ in range(brute_force.count_whole_copies(row.size, row.taken, row.target))
    )
    assert sorted((row.doc_id, row.text) for row in results[4]) == sorted(
        (i, texts[i]) for i in sampled_ids
    )
    ordered_rows = (
        in_training_order((workspace / "source_mixing").load())
        .orderBy("position")
        .drop("position")
        .collect()
    )
    assert (
        sorted(ordered_rows)
        == sorted((row.doc_id, row.text) for row in results[4])
        != ordered_rows
    )
    assert sorted(results[5], key=lambda row: row.start) == expected_token_report(
        ordered_rows
    )
