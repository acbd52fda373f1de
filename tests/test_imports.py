"""Every module loads in a process that has no Spark session yet."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

LOAD_ALL = """
import importlib, pkgutil
import cartwheel
for module in pkgutil.walk_packages(cartwheel.__path__, "cartwheel."):
    if not module.name.endswith("__main__"):
        importlib.import_module(module.name)
"""


def test_modules_load_without_a_session():
    ran = subprocess.run([sys.executable, "-c", LOAD_ALL], cwd=Path(__file__).parents[1], capture_output=True, text=True)
    assert ran.returncode == 0, ran.stderr
