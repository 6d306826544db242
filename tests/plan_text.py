"""Physical plan text of a DataFrame, for plan assertions."""

from __future__ import annotations

import contextlib
import io


def plan_of(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
