"""Check that the documentation stays in sync with the code."""

import ast
import re
from pathlib import Path

from siltflow.cli import JOBS
from tests.support import assert_same_rows, write_landing_file

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_readme_example_pipeline_runs(spark, landing, warehouse):
    namespace = {}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    prices = [("pen", 2.5, 1), ("pen", 2, 2), ("ink", 0, 1)]
    write_landing_file(
        landing,
        "prices",
        1,
        *[dict(zip(("sku", "price", "version"), row)) for row in prices],
    )
    assert_same_rows(
        namespace["refresh_prices"](spark, landing.root.path, warehouse.root.path),
        [("pen", 2.5)],
    )


def test_every_job_is_documented():
    jobs_doc = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_package_imports_follow_documented_layer_order():
    packages = re.findall(
        r"^\| `(\w+)` \|", README.partition("## Layout")[2], re.MULTILINE
    )
    for index, package in enumerate(packages):
        for path in (ROOT / "siltflow" / package).glob("*.py"):
            imports = [
                node.module
                for node in ast.parse(path.read_bytes()).body
                if isinstance(node, ast.ImportFrom)
            ]
            imported_packages = {
                module.split(".")[1]
                for module in imports
                if module.startswith("siltflow.")
            }
            assert imported_packages <= set(packages[: index + 1]), path
