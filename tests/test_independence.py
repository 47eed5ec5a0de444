"""The library and these tests import without the repository's check folder or
entry module."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

PROGRAM = r'''
import importlib, pkgutil, sys

class Blocker:
    def find_spec(self, name, path=None, target=None):
        if name.split(".")[0] in ("_checks", "__spark_entry__"):
            raise ImportError("blocked: " + name)
        return None

sys.meta_path.insert(0, Blocker())
import spreadledger
for info in pkgutil.walk_packages(spreadledger.__path__, "spreadledger."):
    if info.name != "spreadledger.__main__":
        importlib.import_module(info.name)
importlib.import_module("spreadledger.__main__")
for name in ("builders", "compare", "conftest", "test_cli", "test_functions", "test_monitoring", "test_order_books",
             "test_plans", "test_reference_sql", "test_sources", "test_streaming", "test_warehouse"):
    importlib.import_module("tests." + name)
print("ok")
'''


def test_library_and_tests_import_without_check_folder():
    result = subprocess.run([sys.executable, "-c", PROGRAM], cwd=REPO, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr
    assert result.stdout.strip().endswith("ok")
