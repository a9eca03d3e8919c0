"""Reading physical plans in tests."""

import contextlib
import io


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffle_count(tree: str) -> int:
    """Shuffle exchanges in a formatted plan tree (broadcasts excluded)."""
    return sum(1 for line in tree.splitlines() if "Exchange (" in line and "BroadcastExchange" not in line)
