"""Test that each CLI command writes its operator's output. Documents, pages and the email address are synthetic."""

import pandas as pd
import pytest

from flatworth.llm.cli import main
from flatworth.llm.queries import PIECE_MODEL
from flatworth.llm.vocabularies import vocabulary_path
from tests.llm.support import prose

TEXTS = [prose(0), prose(0), f"{prose(1)} someone@example.org", "BUY NOW!!!"]
URLS = ["https://a.example.org/", "https://b.example.org/"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command with path options under ``tmp_path`` and reads back ``output`` if listed."""
    tables = {
        "documents": {
            "doc_id": range(4),
            "text": TEXTS,
            "lang": "en",
            "source": "site",
        },
        "labels": {"doc_id": [0, 1], "quality": 1},
        "benchmark": {"item_id": [1], "text": [prose(1)]},
        "pages": {"page_id": [0, 1], "url": URLS, "html": "<p>same</p>"},
        "urls": {"url": URLS[1:]},
        "rules": {"host": ["b.example.org"], "path": "/", "verdict": "block"},
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(tmp_path / name)

    def run_command(command_spec, **options):
        command, *path_options = command_spec.split()
        options |= {option: tmp_path / option for option in path_options}
        main([command, *(f"--{name}={value}" for name, value in options.items())])
        if "output" in path_options:
            output_pdf = pd.read_parquet(tmp_path / "output")
            return output_pdf.sort_values(output_pdf.columns[0])

    return run_command


@pytest.mark.parametrize(
    ("words", "column", "expected"),
    [
        ("apply-rules documents output", "kept", [True, True, True, False]),
        ("deduplicate documents output", "doc_id", [0, 2, 3]),
        (
            "decontaminate documents benchmark output",
            "contaminated",
            [False, False, True, False],
        ),
        (
            "sanitise documents output",
            "text",
            [text.replace("someone@example.org", "[EMAIL]") for text in TEXTS],
        ),
        ("filter-urls pages rules output", "verdict", ["allow", "block"]),
    ],
)
def test_filter_commands_write_expected_output(run, words, column, expected):
    assert list(run(words)[column]) == expected


def test_shard_assigns_shards_and_preserves_text(run):
    output_pdf = run("shard documents output", shards=3)
    assert list(output_pdf.shard) == [0, 1, 2, 2] and list(output_pdf.text) == TEXTS


def test_score_quality_uses_saved_model(run):
    run("train-quality documents labels model")
    assert list(run("score-quality documents model output").score) == pytest.approx(
        [0.75] * 4
    )


def test_ledger_tracks_additions_and_deletions(run, tmp_path):
    run(
        "add-tokens documents ledger",
        batch="first",
        vocabulary=vocabulary_path("byte_bpe_50k.tiktoken"),
    )
    run("retract-tokens ledger", batch="second", documents=tmp_path / "labels")
    assert list(run("report-tokens ledger output").n_docs) == [2] * 4


def test_encode_decode_round_trip(run, tmp_path):
    run(
        "encode documents",
        model=vocabulary_path(PIECE_MODEL),
        output=tmp_path / "ids",
        seed=3,
    )
    assert (
        list(
            run(
                "decode output",
                model=vocabulary_path(PIECE_MODEL),
                documents=tmp_path / "ids",
            ).decoded
        )
        == TEXTS
    )


def test_fetches_archived_page_by_url(run, tmp_path):
    run("archive pages", output=tmp_path / "archive")
    (page,) = run("fetch archive urls output").itertuples()
    assert (page.page_id, page.refers_to, page.payload) == (1, 0, b"<p>same</p>")
