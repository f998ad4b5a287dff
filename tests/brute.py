"""Plain-Python versions of the feed and silver rules, used as independent checks."""

from __future__ import annotations

import ast
import datetime as dt
import hashlib
import re
import xml.etree.ElementTree as ET

ITEM = re.compile(r"(?s)<item\b[^>]*>.*?</item>|<entry\b[^>]*>.*?</entry>")
BARE_AMP = re.compile(r"&(?!(?:#[0-9]+|#x[0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);)")
NS = {"dc": "urn:dc", "media": "urn:media", "atom": "urn:atom", "content": "urn:content"}
WS = " \t\n\r"


def repair(text: str) -> str:
    out = []
    for i, part in enumerate(text.split("<![CDATA[")):
        if i == 0:
            out.append(BARE_AMP.sub("&amp;", part.replace("&nbsp;", "\u00a0")))
            continue
        end = part.find("]]>")
        if end < 0:
            out.append(part)
        else:
            rest = part[end + 3 :]
            out.append(part[: end + 3] + BARE_AMP.sub("&amp;", rest.replace("&nbsp;", "\u00a0")))
    return "<![CDATA[".join(out)


def _text(el):
    if el is None:
        return None
    return "".join(el.itertext()).strip(WS)


def parse_item(raw: str):
    """Entry fields of one item, or None when it is not well-formed."""
    decl = " ".join(f'xmlns:{k}="{v}"' for k, v in NS.items())
    try:
        root = ET.fromstring(f"<wrap {decl}>{repair(raw)}</wrap>")[0]
    except ET.ParseError:
        return None
    kids = list(root)

    def first(*names):
        for name in names:
            for k in kids:
                if k.tag == name:
                    return k
        return None

    def t(*names):
        for name in names:
            el = first(name)
            if el is not None:
                return _text(el)
        return None

    if root.tag == "item":
        link = t("link")
        summary = t("description")
        published = t("pubDate")
        author = t("author")
        if author is None:
            author = t("{urn:dc}creator")
        ident = t("guid")
        tags = [{"term": _text(c), "scheme": c.get("domain"), "label": c.get("label")} for c in kids if c.tag == "category"]
    else:
        link = None
        for k in kids:
            if k.tag == "link" and k.get("href") is not None and k.get("rel") in (None, "alternate"):
                link = k.get("href")
                break
        summary = t("summary")
        published = t("published")
        a = first("author")
        author = None if a is None else _text(next((x for x in a if x.tag == "name"), None))
        ident = t("id")
        tags = [{"term": c.get("term"), "scheme": c.get("scheme"), "label": c.get("label")} for c in kids if c.tag == "category"]
    media = [dict(c.attrib) for c in kids if c.tag == "{urn:media}content"]
    return {
        "title": t("title"),
        "link": link,
        "summary": summary,
        "published": published,
        "author": author,
        "id": ident,
        "tags": tags or None,
        "media_content": media or None,
    }


def stable_id(title, source):
    return hashlib.sha256(f"{'nan' if title is None else title}{source}".encode()).hexdigest()


def parse_polls(polls):
    """(entries, corrupt) from rows of (poll_id, source, fetched_at, http_status, body)."""
    seen, entries, corrupt = set(), [], []
    for poll_id, source, fetched_at, status, body in polls:
        if poll_id in seen or body is None or status is None or not 200 <= status <= 299:
            continue
        seen.add(poll_id)
        text = body.decode("utf-8", errors="replace")
        if text.startswith("\ufeff"):
            text = text[1:]
        for pos, m in enumerate(ITEM.finditer(text)):
            fields = parse_item(m.group(0))
            if fields is None:
                corrupt.append((poll_id, pos, source, m.group(0)))
                continue
            fields.update(poll_id=poll_id, entry_pos=pos, source=source, fetched_at=fetched_at)
            fields["unique_id"] = stable_id(fields["title"], source)
            entries.append(fields)
    return entries, corrupt


def tag_terms(text):
    if text is None:
        return None, None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None, None
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return None, None
    terms = [v["term"] for v in value if "term" in v]
    return (terms[0] if terms else None, terms[1] if len(terms) > 1 else None)


def utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
