"""Labelled pages to train the extraction of main text on.

The layouts are made up and cover the usual ways to mark up an article and what
surrounds it. Elements with ``data-main="1"`` are main text with all they hold,
except for parts marked ``data-main="0"``. ``{s}`` stands for a few words,
``{m}`` for a sentence and ``{l}`` for a paragraph of filler.
"""

from __future__ import annotations

import random
import re

MENU = '<ul><li><a href="/">{s}</a></li><li><a href="/b">{s}</a></li><li><a href="/c">{s}</a></li></ul>'
BODY = "<h1>{s}</h1><p>{l}</p><p>{m}</p><h2>{s}</h2><p>{l}</p><p>{s}</p><ul><li>{m}</li><li>{s}</li></ul><p>{l} <a href='/x'>{s}</a> {m}</p>"
PLAIN = "<h1>{m}</h1><p>{l}<p>{s}<p>{m}<blockquote>{m}</blockquote><p>{l}"
COMMENTS = '<div class="comment"><b>{s}</b><p>{m}</p></div><div class="comment"><p>{l}</p><a href="#">{s}</a></div>'
FORM = '<form action="/go"><label>{s}</label><input name="q"><p>{s}</p><button>{s}</button></form>'

INSIDE = [f'<div class="{name}" data-main="0"><p>{{m}}</p></div>' for name in ("notice", "sidebar", "menu", "header", "contact-form", "alert")]

LAYOUTS = [
    f'<body><main data-main="1">{INSIDE[0]}{INSIDE[3]}<nav data-main="0">{MENU}</nav><article>{PLAIN}{INSIDE[1]}<p>{{m}}</p></article></main></body>',
    f'<body><div id="main" data-main="1">{INSIDE[2]}<div><p>{{l}}</p><div>{{m}}</div></div>{INSIDE[4]}{INSIDE[5]}<div class="text">{PLAIN}</div></div></body>',
    f'<body><article data-main="1">{BODY}<form data-main="0"><p>{{m}}</p></form><p>{{m}}</p></article><section class="comments"><article class="comment"><p>{{l}}</p></article><article class="comment"><p>{{m}}</p></article></section></body>',
    f'<body><div class="page"><div class="header">{{m}}</div><div class="content" data-main="1"><p>{{m}}</p><p>{{s}}</p></div><div class="sidebar"><p>{{l}}</p></div></div></body>',
    '<p data-main="1">{l}</p><p data-main="1">{m}</p><div id="footer">{s}</div>',
    f'<body><nav>{MENU}</nav><div class="ad">{{m}}</div><article data-main="1">{BODY}</article><footer>&copy; {{s}} {{m}}</footer></body>',
    f'<body><header><a href="/">{{s}}</a>{MENU}</header><main data-main="1">{BODY}</main><aside>{{m}}{MENU}</aside><footer><p>{{s}}</p></footer></body>',
    f'<div id="header"><h2>{{s}}</h2>{MENU}</div><div id="content" data-main="1">{PLAIN}</div><div id="sidebar"><h3>{{s}}</h3><p>{{m}}</p></div><div id="footer">{{s}}</div>',
    f'<div class="cookie-notice"><p>{{m}} <a href="/p">{{s}}</a></p></div><div class="wrapper"><div class="post-content" data-main="1">{BODY}</div><div class="related">{MENU}</div></div>',
    f'<body><div class="top-menu">{MENU}</div><article data-main="1">{PLAIN}<div class="advert" data-main="0">{{m}}</div><p>{{m}}</p></article><section id="comments"><h3>{{s}}</h3>{COMMENTS}</section></body>',
    f'<body><div role="banner">{{m}}</div><div role="main" data-main="1">{BODY}<aside data-main="0"><p>{{m}}</p></aside><p>{{l}}</p></div>{FORM}<div role="contentinfo">{{m}}</div></body>',
    f'<body><nav>{MENU}</nav><main><article data-main="1"><header><h1>{{m}}</h1></header>{PLAIN}<footer data-main="0">{{s}} {MENU}</footer></article><div class="newsletter-signup"><p>{{m}}</p>{FORM}</div></main></body>',
    f'<table><tr><td class="nav">{MENU}</td><td class="text" data-main="1">{BODY}</td><td class="promo"><p>{{m}}</p></td></tr></table>',
    f'<body><div class="alert notice">{{m}}</div><div class="container"><div class="entry" data-main="1">{PLAIN}{BODY}</div><ol class="comment-list"><li>{{l}}</li><li>{{m}}</li></ol></div><div class="share">{MENU}</div></body>',
    f'<body><header><p>{{m}}</p></header><div class="story-body" data-main="1">{PLAIN}<div class="share-buttons" data-main="0">{MENU}</div><p>{{m}}</p><section class="comments" data-main="0">{COMMENTS}</section></div><footer>{{l}}</footer></body>',
    f'<body><div class="breadcrumbs"><a href="/">{{s}}</a> <a href="/c">{{s}}</a></div><article data-main="1">{PLAIN}</article><aside class="widget"><h4>{{s}}</h4><p>{{l}}</p></aside><div class="sponsored"><p>{{m}}</p></div></body>',
    f'<body><div><div>{MENU}</div><div data-main="1">{PLAIN}{BODY}</div><div>{{s}} <a href="/t">{{s}}</a></div></div></body>',
    f'<body><article data-main="1"><h1>{{s}}</h1><p>{{s}}</p></article><footer><p>{{l}}</p></footer><div class="popup">{{m}}</div></body>',
    f'<body><nav>{MENU}</nav><article data-main="1"><h1>{{m}}</h1><section><h2>{{s}}</h2><p>{{l}}</p><table><tr><th>{{s}}</th><td>{{s}}</td></tr></table><pre>{{m}}</pre></section><figure><figcaption>{{m}}</figcaption></figure></article>{FORM}</body>',
    '<body><div class="x7k2q" data-main="1"><h1>{m}</h1><p>{l}</p></div></body>',
    f'<body><div class="css-1q8z">{MENU}</div><div class="css-77ab" data-main="1"><h1>{{s}}</h1><p>{{l}}</p><p>{{l}}</p></div><div class="css-9f">{{s}}</div></body>',
    f'<body><div id="r1"><div class="k3">{MENU}</div><div class="k4"><div data-main="1">{PLAIN}</div></div><div class="k5"><p>{{s}}</p></div></div></body>',
    '<body data-main="1"><h1>{s}</h1><p>{l}</p></body>',
    f'<body data-main="1">{PLAIN}</body>',
    '<body data-main="1"><pre>{l} {l} {l}</pre></body>',
    '<body data-main="1">{l} {l} {l}</body>',
    f'<body><article data-main="1"><h1>{{s}}</h1><section id="search-results-explained"><h2>{{s}}</h2><p>{{l}}</p></section><div class="related-work"><p>{{l}}</p></div></article><div class="related-links">{MENU}</div></body>',
]


def labelled_pages(copies: int = 12, seed: int = 0, layouts: list[str] = LAYOUTS) -> list[str]:
    """Every one of the ``layouts`` ``copies`` times, each with its own filler."""
    pick = random.Random(seed)
    lengths = {"s": (1, 5), "m": (6, 20), "l": (25, 150)}

    def filler(match: re.Match) -> str:
        words = ["".join(pick.choices("aeionrstlu", k=pick.randint(2, 9))) for _ in range(pick.randint(*lengths[match[1]]))]
        return " ".join(words).capitalize() + ("." if match[1] != "s" or pick.random() < 0.3 else "")

    return [re.sub(r"\{([sml])\}", filler, layout) for layout in layouts for _ in range(copies)]
