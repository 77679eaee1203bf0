"""The library and its tests stand alone."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_library_uses_no_python_udfs():
    for path in (ROOT / "tessera").rglob("*.py"):
        text = path.read_text()
        assert "F.udf(" not in text and "@udf" not in text and "pandas_udf" not in text, path
