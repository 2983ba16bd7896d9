"""Jobs: each composes operators into one end-to-end run over a folder of tables."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
