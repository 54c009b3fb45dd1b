"""CLI tests that run jobs on synthetic pages, files and conversations."""

from cropmart.cli import main
from cropmart.llm import jobs
from cropmart.llm.corpus import CONVERSATIONS, FILES, PAGES
from cropmart.session import overridden
from tests.support import to_sorted_tuples, write_inputs


def test_jobs_read_inputs_apply_options_and_write_output(spark, tmp_path):
    def run_job(job, *options):
        # The CLI changes the shared test session's time zone, so restore it afterwards.
        with overridden(spark, {"spark.sql.session.timeZone": "UTC"}):
            main(
                [job, input_path, "--output", str(tmp_path / job), *options],
                modules=[jobs],
            )
        return spark.read.parquet(str(tmp_path / job))

    rows_by_table = {
        PAGES: [
            (1, "https://example.net/bad?utm_source=x"),
            (2, "https://example.net/good"),
        ],
        FILES: [
            (1, "r", "LICENSE", "Released under the MIT License."),
            (2, "r", "src/a.py", "print()"),
        ],
        CONVERSATIONS: [(1, 0, "user", "Hi")],
    }
    input_path = write_inputs(tmp_path / "in", rows_by_table)
    (tmp_path / "list.txt").write_text("http://example.net/bad\n")

    assert to_sorted_tuples(
        run_job("judge_urls", "--block-list", str(tmp_path / "list.txt")),
        "page_id",
        "verdict",
    ) == [
        (1, "block"),
        (2, "allow"),
    ]
    assert to_sorted_tuples(run_job("scan_licenses"), "license", "origin") == [
        ("MIT", "inherited"),
        ("MIT", "license_file"),
    ]
    assert to_sorted_tuples(run_job("format_conversations"), "formatted") == [
        ("<s>[INST]Hi[/INST]",)
    ]
