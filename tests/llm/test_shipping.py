"""Tests that task functions can be unpickled on executors without graphweft installed."""

import subprocess
import sys

from pyspark import cloudpickle

from graphweft.llm import (
    bloom_cascade,
    bpe,
    gray_index,
    html_extraction,
    line_dedup,
    periodic_runs,
    prefix_trie,
    simhash,
    substring_dedup,
    toxicity,
    warc,
    warc_sink,
)


def test_task_functions_unpickle_without_graphweft():
    task_functions = [
        bloom_cascade._filter_key_batches,
        bpe._encode_batches,
        bpe._decode_batches,
        gray_index._search_shards,
        html_extraction._hash_subtrees,
        html_extraction._extract_text_batches,
        line_dedup._update_filter,
        line_dedup._probe_batches,
        line_dedup._probe_shards,
        periodic_runs._collapse_batches,
        prefix_trie._count_words,
        prefix_trie._build_slices,
        prefix_trie._merge_partial_nodes,
        simhash._fingerprint_batches,
        substring_dedup._find_anchor_spans,
        substring_dedup._extract_passages,
        substring_dedup._compare_windows,
        substring_dedup._remove_duplicate_spans,
        toxicity._fit_sample,
        toxicity._score_batches,
        warc._render_batches,
        warc._parse_files,
        warc_sink._probe_arrow_access,
        warc_sink._write_staged_files,
        warc_sink._commit_staged_files,
        warc_sink._render_text_sink_lines,
    ]
    unpickle_script = "import pickle, sys; sys.modules['graphweft'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )
