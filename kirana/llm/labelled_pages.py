"""Labelled web pages to train main-text extraction on.

Pages are composed from the parts that sites are commonly built of.  Every part
carries ``data-main``: 1 if its text belongs to the article, else 0.  Words are
made up; only structure, names, lengths, links and sentences tell the parts apart.
Many articles stand in elements without a name, with a name that says nothing, or
directly in the page.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

#: Elements that hold an article, and words in their class names.
ARTICLE_TAGS = ("article", "article", "main", "div", "div", "section")
ARTICLE_NAMES = ("content", "article", "post", "entry", "story", "body", "text", "main", "page", "blog", "news", "")
#: What else a page holds: elements and words in their class names, by kind.
OTHER_PARTS = {
    "menu": (("nav", "div", "ul", "nav"), ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "links", "tabs", "")),
    "header": (("header", "div", "header"), ("header", "top", "masthead", "site", "logo", "branding", "head", "")),
    "footer": (("footer", "div", "footer"), ("footer", "bottom", "copyright", "legal", "imprint", "foot", "")),
    "sidebar": (("aside", "div", "aside"), ("sidebar", "side", "widget", "related", "popular", "recommended", "more", "teaser", "")),
    "notice": (("div", "section", "dialog"), ("cookie", "consent", "notice", "alert", "banner", "gdpr", "popup", "modal", "warning", "message", "privacy")),
    "advert": (("div", "aside", "section", "ins"), ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "adsbox")),
    "form": (("form", "form", "div"), ("form", "search", "newsletter", "subscribe", "signup", "login", "contact", "")),
    "comments": (("section", "div", "ol", "ul"), ("comments", "comment", "replies", "reply", "disqus", "discussion", "responses", "reviews")),
    "sharing": (("div", "ul"), ("share", "social", "sharing", "follow", "tags", "meta", "toolbar")),
}
#: Parts without a telling name are told apart by their element.
NAMELESS = ("nav", "header", "footer", "aside", "form")


def _words(rng: random.Random, n: int) -> str:
    """Words of a text, mostly with the marks of sentences."""
    marks = rng.choice((("",), ("",) * 8 + (",", "."), ("",) * 12 + (",", ".")))
    return " ".join("x" * rng.randint(2, 10) + rng.choice(marks) for _ in range(n)) + rng.choice((".", ".", ""))


def _label(rng: random.Random, n: int) -> str:
    """Words of a link or a field."""
    return " ".join("x" * rng.randint(2, 10) for _ in range(n)) + rng.choice(("", "", "."))


def _any_name(rng: random.Random) -> str:
    """A class that says nothing about the element, or none."""
    return rng.choice(("", f' class="{"".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))}"'))


def _name(rng: random.Random, words: tuple[str, ...], tag: str) -> str:
    word = rng.choice([w for w in words if w or tag in (*NAMELESS, "article", "main")])
    other = rng.choice(("", "", "box", "wrap", "inner", "area", "list", "block"))
    attribute = rng.choice(("class", "class", "id"))
    return f' {attribute}="{"-".join(x for x in (word, other) if x)}"' if word else ""


def _part(rng: random.Random, kind: str) -> str:
    tags, names = OTHER_PARTS[kind]
    tag = rng.choice(tags)
    link = lambda: f'<a href="#">{_label(rng, rng.randint(1, 5))}</a>'
    if kind in ("menu", "sharing") or kind in ("sidebar", "footer") and rng.random() < 0.5:
        items = [f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))]
        inner = "".join(items) if tag in ("ul", "ol") else f"<ul>{''.join(items)}</ul>"
    elif kind == "comments":
        item = "li" if tag in ("ul", "ol") else rng.choice(("div", "article", "p"))
        inner = "".join(f"<{item}><p>{_words(rng, rng.randint(3, 70))}</p></{item}>" for _ in range(rng.randint(1, 5)))
    elif kind == "form":
        inner = f"<label>{_label(rng, 3)}</label><input><select><option>{_label(rng, 1)}</option></select><button>{_label(rng, 1)}</button>"
    else:
        text = _words(rng, rng.randint(2, 45))
        inner = rng.choice((text, f"<p>{text}</p>", f"<h3>{_words(rng, 3)}</h3><p>{text}</p>", f"{text} {link()}", f"<span>{text}</span>"))
    name = _any_name(rng) if kind == "menu" and rng.random() < 0.3 else _name(rng, names, tag)
    return f'<{tag}{name} data-main="0">{inner}</{tag}>'


def _blocks(rng: random.Random) -> str:
    """Headings, paragraphs and other blocks of an article, with foreign parts between them."""
    blocks = []
    if rng.random() < 0.8:
        blocks.append(f"<h1>{_words(rng, rng.randint(1, 12))}</h1>")
    for _ in range(rng.randint(1, 9)):
        text = _words(rng, rng.choice((1, 3, 8, 25, 60, 120)))
        if rng.random() < 0.2:
            text += f' <a href="#">{_words(rng, 2)}</a> {_words(rng, 4)}'
        blocks.append(rng.choice((
            *[f"<p>{text}</p>"] * 6, f"<p><b>{text}<br>", f"<p>{text}", f"<h2>{text[:60]}</h2>", f"<blockquote><p>{text}</p></blockquote>",
            f"<ul><li>{text}</li><li>{_words(rng, 3)}</li></ul>", f"<div>{text}</div>", f"{text}<br>", f"<pre>{text}</pre>",
            f"<table><tr><td>{text}</td><td>{_words(rng, 1)}</td></tr></table>", f"<figure><figcaption>{text[:80]}</figcaption></figure>")))
        if rng.random() < 0.3:
            blocks.append(_part(rng, rng.choice(("advert", "sharing", "form", "sidebar", "notice"))))
    return "".join(blocks)


def _article(rng: random.Random) -> str:
    tag = rng.choice(ARTICLE_TAGS)
    if rng.random() < 0.4:
        text = "".join(f"<p>{_words(rng, rng.randint(25, 120))}</p>" for _ in range(rng.choice((1, 1, 1, 2, 3, 6))))
        return f'<{tag}{_any_name(rng)} data-main="1">{text}</{tag}>'
    return f'<{tag}{_name(rng, ARTICLE_NAMES, tag)} data-main="1">{_blocks(rng)}</{tag}>'


def labelled_pages(n: int = 500, seed: int = 11) -> list[str]:
    """``n`` pages; the same ones for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        before = [_part(rng, k) for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
        after = [_part(rng, k) for k in ("sharing", "comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.45]
        if rng.random() < 0.15:
            before = after = []
        kind = rng.random()
        if kind < 0.04:
            pages.append(f'<!--data-main="1"-->{_words(rng, rng.randint(10, 300))}')
            continue
        if kind < 0.35:
            ends = rng.choice((("<p>", "</p>"), ("<p>", "</p>"), ("", "<br>")))
            texts = [_words(rng, rng.randint(25, 120)).join(ends) for _ in range(rng.randint(1, 6))]
            loose = "".join([f"<h1>{_label(rng, rng.randint(1, 9))}</h1>" * rng.randint(0, 1), *texts, _blocks(rng) * rng.randint(0, 1)])
            holder = rng.choice(("body", "body", "div"))
            inner = f'<{holder} data-main="1">{"".join([*before, loose, *after])}</{holder}>'
            pages.append(f'<html>{inner}</html>' if holder == "body" else f'<html><body data-main="0">{inner}</body></html>')
            continue
        inner = [_article(rng)]
        if rng.random() < 0.3:
            inner = [f"<div{rng.choice(('', ' class=\"wrapper\"', ' id=\"container\"', ' class=\"row\"', ' id=\"page\"', ' class=\"has-sidebar\"', ' class=\"fixed-header\"'))}>", *before, *inner, *after, "</div>"]
            before = after = []
        pages.append(f'<html><head><title>{_words(rng, 4)}</title></head><body data-main="0">{"".join([*before, *inner, *after])}</body></html>')
    return pages
