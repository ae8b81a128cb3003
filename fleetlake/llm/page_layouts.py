"""Labelled web pages for training the extractor of main text.

No labelled pages come with a crawl.  These pages are made up from common layouts:
the article sits in differently named containers among menus, notices, adverts,
forms, sidebars, comments and footers.  Words of the article carry ``MAIN``.
"""

from __future__ import annotations

from random import Random

MAIN = "\ue000"  # a private-use character, so no page text contains it
LETTERS = "etaoinshrdlucmfwypvbgkéüñö"


def words(r: Random, least: int, most: int, main: bool = False) -> str:
    """Made-up sentences of the given number of words."""
    size = r.randint(least, most)
    out = ["".join(r.choices(LETTERS, k=r.randint(1, 9))) for _ in range(size)]
    for i in range(0, size, r.randint(5, 18)):
        out[i] = (". " if i else "") + out[i].capitalize()
    text = " ".join(out).replace(" . ", ". ") + r.choice(["", ".", ".", "!"])
    return MAIN + text if main else text


def element(r: Random, tags: str, names: str, inner: str, unnamed: float = 0.25) -> str:
    """``inner`` in one of the tags, usually with one of the names as class or id."""
    tag = r.choice(tags.split())
    name = "" if r.random() < unnamed else f' {r.choice(["class", "id", "class"])}="{r.choice(names.split())}"'
    return f"<{tag}{name}>{inner}</{tag}>"


def link_list(r: Random, least: int = 2, most: int = 12, length: int = 3) -> str:
    links = [f'<a href="/x">{words(r, 1, length)}</a>' for _ in range(r.randint(least, most))]
    return "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if r.random() < 0.7 else " | ".join(links)


def menu(r: Random) -> str:
    return element(r, "nav nav div", "menu main-nav navbar site-navigation breadcrumbs", link_list(r), 0.4)


def masthead(r: Random) -> str:
    inner = element(r, "div h1 p", "logo brand site-title", words(r, 1, 4)) + (menu(r) if r.random() < 0.6 else "")
    return element(r, "header header div", "site-header header masthead top-bar", inner)


def advert(r: Random) -> str:
    return element(r, "div div aside section", "ad ads advert promo sponsored ad-slot", words(r, 2, 30), 0.03)


def notice(r: Random) -> str:
    inner = f"<p>{words(r, 5, 35)}</p>" + ("<button>ok</button>" if r.random() < 0.5 else "")
    return element(r, "div div section aside", "cookie-notice consent-banner notice alert privacy-popup gdpr", inner, 0.03)


def form(r: Random) -> str:
    inner = f"<label>{words(r, 1, 5)}</label><input name='q'>" + (f"<p>{words(r, 3, 20)}</p>" if r.random() < 0.6 else "")
    return f"<form>{inner}</form>" if r.random() < 0.7 else element(r, "div", "newsletter-form signup subscribe login", inner, 0)


def sidebar(r: Random) -> str:
    parts = [f"<h3>{words(r, 1, 4)}</h3>{r.choice([link_list(r, length=9), f'<p>{words(r, 5, 40)}</p>'])}" for _ in range(r.randint(1, 4))]
    return element(r, "aside aside div", "sidebar widget-area right-rail secondary", "".join(parts), 0.1)


def comments(r: Random) -> str:
    one = r.choice(["li", "div", "article", "p"])
    parts = [f"<{one} class='{r.choice(['comment', 'reply', 'comment-body'])}'><b>{words(r, 1, 2)}</b> {words(r, 2, 80)}</{one}>" for _ in range(r.randint(1, 8))]
    if r.random() < 0.4:
        parts = [f"<div><p>{words(r, 2, 80)}</p></div>" for _ in parts]
    head = f"<h3>{words(r, 1, 3)}</h3>" if r.random() < 0.7 else ""
    return element(r, "section div div ol", "comments comment-list discussion replies user-comments responses", head + "".join(parts), 0.02)


def related(r: Random) -> str:
    return element(r, "div section aside", "related share social-links recommended read-more tags author-bio", r.choice([link_list(r, length=9), words(r, 3, 20)]), 0.03)


def footer(r: Random) -> str:
    inner = f"&copy; {words(r, 1, 30)}" + (link_list(r) if r.random() < 0.4 else "")
    return element(r, "footer footer footer div", "footer site-footer copyright colophon", f"<p>{inner}</p>" if r.random() < 0.4 else inner, 0.3 if r.random() < 0.7 else 0)


def paragraph(r: Random) -> str:
    text = words(r, 1, r.choice([3, 15, 60, 200]), True)
    kind = r.random()
    if kind < 0.6:
        return f"<p>{text}</p>"
    if kind < 0.72:
        return f"<p><b>{text}<br>"
    if kind < 0.8:
        return f"<h2>{words(r, 1, 8, True)}</h2><p>{text} <a href='/y'>{words(r, 1, 3)}</a></p>"
    if kind < 0.88:
        return "<ul>" + "".join(f"<li>{words(r, 1, 20, True)}</li>" for _ in range(r.randint(1, 6))) + "</ul>"
    if kind < 0.93:
        return f"<blockquote>{text}</blockquote>"
    if kind < 0.96:
        return f"<table><tr><td>{words(r, 1, 5, True)}</td><td>{words(r, 1, 5, True)}</td></tr></table>"
    return f"<div>{text}</div>"


def article(r: Random) -> str:
    title = f"<h1>{words(r, 1, 14, True)}</h1>" if r.random() < 0.85 else ""
    if title and r.random() < 0.2:
        title = f"<header>{title}</header>"
    parts = [paragraph(r) for _ in range(r.choice([1, 1, 2, 4, 8, 20, 40]))]
    for extra in (advert, related, form, notice, menu):
        if r.random() < 0.08:
            parts.insert(r.randint(0, len(parts)), extra(r))
    if r.random() < 0.3:
        parts = [element(r, "div section", "entry-content post-body article-text story", "".join(parts), 0.4)]
    if r.random() < 0.12:
        parts.append(comments(r))
    if r.random() < 0.08:
        parts.append(element(r, "footer", "post-footer", words(r, 1, 12), 0.5))
    return element(r, "article article main div div section", "content post-content article story main-content entry", title + "".join(parts), 0.35)


def page(seed: int) -> str:
    """One page; the same seed always gives the same page."""
    r = Random(seed)
    chances = [(menu, 0.6), (masthead, 0.5), (notice, 0.3), (advert, 0.45), (sidebar, 0.2), (form, 0.15)]
    above = [make(r) for make, chance in chances if r.random() < chance]
    below = [make(r) for make, chance in [(related, 0.25), (comments, 0.35), (sidebar, 0.3), (advert, 0.2), (form, 0.15), (notice, 0.15)] if r.random() < chance]
    r.shuffle(above)
    r.shuffle(below)
    middle = article(r) if r.random() < 0.95 else ""
    for _ in range(r.choice([0, 0, 1, 2])):
        inside = above.pop() if above and r.random() < 0.3 else ""
        after = below.pop(0) if below and r.random() < 0.5 else ""
        middle = element(r, "div div main", "wrapper container row column page layout site", inside + middle + after, 0.4)
    bottom = footer(r) if r.random() < 0.85 else ""
    head = f"<head><title>{words(r, 1, 9)}</title><style>p{{margin:0}}</style></head>"
    return f"<!DOCTYPE html><html>{head}<body>{''.join(above)}{middle}{''.join(below)}{bottom}</body></html>"
