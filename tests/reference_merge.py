"""Page-by-page replay of the merge rules, as a brute-force check.

Each page either seeds its key's document (first page) and then runs the
update, or only runs the update (later pages), exactly as the rules state.
"""

from __future__ import annotations

import datetime as dt
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def lower(text: str) -> str:
    return text.replace("Σ", "σ").lower()


def blank(text):
    return None if text is None or text.strip() == "" or re.fullmatch(r"\s*", text) else text


def iso(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def replay(pages, lists: str = "raw"):
    """``pages``: dicts with title, redirect, ts, format, text in load order."""
    docs: dict[str, dict] = {}
    for p in pages:
        title, redirect = p["title"], p["redirect"]
        target = redirect if redirect is not None else title
        if target is None:
            continue
        key = lower(target)
        is_red = redirect is not None
        doc = docs.get(key)
        if doc is None:
            doc = {"title": target, "redirects": [title] if is_red else [], "input": [title],
                   "output": target, "body": None, "timestamp": None, "format": None,
                   "has_article": False}
            if not is_red:
                doc.update(body=blank(p["text"]), timestamp=iso(p["ts"]), format=p["format"],
                           has_article=True)
            docs[key] = doc
        if is_red:
            doc["redirects"].append(title)
        doc["input"].append(title)
        if not is_red:
            doc["input"].append(title)
            doc.update(title=title, body=blank(p["text"]), timestamp=iso(p["ts"]),
                       format=p["format"], has_article=True)
    if lists == "distinct":
        for doc in docs.values():
            doc["redirects"] = sorted({t for t in doc["redirects"] if t is not None},
                                      key=lambda s: s.encode())
            doc["input"] = sorted({t for t in doc["input"] if t is not None},
                                  key=lambda s: s.encode())
    return docs
