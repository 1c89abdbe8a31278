"""Labelled web pages to train text extraction on, assembled from common page parts.

Each page is made up for training: site chrome around an article, in the mark-up styles that
sites use. The article's own blocks carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

_WORDS = ("lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt "
          "ut labore et dolore magna aliqua enim ad minim veniam quis nostrud").split()

#: Names that sites give to containers of each kind of chrome, as class or id.
_CHROME = {
    "nav": "nav navbar navigation menu breadcrumb breadcrumbs toolbar topbar tabs pagination toc",
    "header": "header masthead site-header branding logo topbar banner tagline",
    "footer": "footer site-footer copyright colophon legal bottom imprint",
    "aside": "sidebar aside widget related recommended trending popular rail secondary tags",
    "div": "ad ads advert advertisement sponsored sponsor promo promotion banner-ad commercial",
    "section": "comments comment comment-list respond replies discussion disqus reader-comments",
    "form": "form search login signup subscribe newsletter contact-form",
    "dialog": "notice cookie cookies consent gdpr alert popup modal overlay disclaimer message "
              "paywall share social",
}
_ARTICLE = ("article", "main", 'div class="content"', 'div id="content"', 'div class="post"',
            'div class="entry-content"', 'div class="article-body"', 'section class="story"',
            'div id="main"', 'div class="text"', 'div role="main"', "div", "section", "td")


def _text(rng: random.Random, low: int, high: int) -> str:
    words = [rng.choice(_WORDS) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice((".", ".", ".", "", "!", "?"))


def _chrome(rng: random.Random, kind: str) -> str:
    name = rng.choice(_CHROME[kind].split())
    tag = kind if rng.random() < 0.5 else rng.choice(("div", "section", "div", "ul", "span"))
    named = f' {rng.choice(("class", "id"))}="{name}"'
    if tag == kind and kind not in ("div", "section", "dialog") and rng.random() < 0.6:
        named = ""
    if kind in ("nav", "header", "footer") and rng.random() < 0.6:
        inner = "".join(f'<li><a href="/">{_text(rng, 1, 3)}</a></li>'
                        for _ in range(rng.randint(2, 6)))
        inner = f"<ul>{inner}</ul>"
    elif kind == "form":
        inner = f"<label>{_text(rng, 1, 4)}</label><input><button>{_text(rng, 1, 2)}</button>"
    else:
        inner = "".join(rng.choice(("<p>{}</p>", "<div>{}</div>", "{}", "<h3>{}</h3>")).format(
            _text(rng, 1, 40)) for _ in range(rng.randint(1, 4)))
    return f"<{tag}{named}>{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    container = rng.choice(_ARTICLE[:2] * 5 + _ARTICLE)
    parts = [f"<h1 data-main>{_text(rng, 2, 12)}</h1>"] if rng.random() < 0.9 else []
    plain = container in ("div", "section", "td")
    for _ in range(rng.randint(1, 10)):
        text = _text(rng, 8 if plain else 1, 80)
        if rng.random() < 0.15:
            text = f'<b>{text}</b> <a href="/">{_text(rng, 1, 3)}</a>'
        tag = rng.choice(("p",) * 8 + ("blockquote", "h2", "li", "pre", "div", "td", "figcaption"))
        parts.append(f"<{tag} data-main>{text}</{tag}>")
        if rng.random() < 0.12:
            parts.append(_chrome(rng, rng.choice(("div", "aside", "form", "dialog", "nav"))))
    if rng.random() < 0.2:
        parts.append(_chrome(rng, rng.choice(("section", "footer"))))
    return f"<{container}>{''.join(parts)}</{container.split()[0]}>"


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """``count`` pages, the same ones for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        kinds = list(_CHROME)
        above = [_chrome(rng, rng.choice(("nav", "header", "div", "dialog", "form")))
                 for _ in range(rng.randint(0, 4))]
        below = [_chrome(rng, rng.choice(kinds)) for _ in range(rng.randint(0, 5))]
        pages.append(f"<html><head><title>{_text(rng, 2, 12)}</title></head><body>"
                     f"{''.join(above)}{_article(rng)}{''.join(below)}</body></html>")
    return pages
