"""Pages with labelled parts, from which the content model learns.

All of them are made up. A page is a list of (markup, 1 if it is main text else
0); parts of the main text may hold parts that are not."""

from __future__ import annotations

import re

ARTICLES = (
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ('<div class="content">', "</div>"),
    ('<main id="main"><article class="post">', "</article></main>"),
    ('<div id="content" class="main-content">', "</div>"),
    ('<div class="article-body">', "</div>"),
    ('<section class="entry-content">', "</section>"),
    ('<div class="post-content"><div class="text">', "</div></div>"),
    ('<article role="main"><section class="story">', "</section></article>"),
)

TEXTS = (
    "<h1>A bridge for the valley</h1><p>Work on the bridge began in spring.</p><p>It will take two years.</p>",
    "<header><h1>How bread rises</h1></header><p>Yeast turns sugar into gas.</p><ul><li>Flour</li><li>Water</li></ul>",
    "<h2>Notes on rivers</h2><p>Rivers carry sand.</p><blockquote><p>Water finds its way.</p></blockquote><p>They slow near the sea.</p>",
    "<h1>Results</h1><table><tr><th>Town</th><td>12</td></tr></table><p>The numbers rose.</p><pre>a = 1</pre>",
    "<h1>On foot</h1><div><p>The path climbs slowly.</p></div><h3>The way back</h3><p>It is shorter.</p><figure><figcaption>The hut</figcaption></figure>",
)

LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>'
BESIDE = (
    f"<nav>{LINKS}</nav>",
    f'<div class="menu">{LINKS}</div>',
    f'<div id="navigation" class="nav navbar">{LINKS}</div>',
    '<header class="site-header"><h1>The Daily Page</h1><p>News since 1990</p></header>',
    '<div id="header" class="header banner"><p>The Daily Page</p></div>',
    "<footer><p>All rights reserved.</p></footer>",
    '<div class="footer" id="footer"><p>Imprint</p><div>Contact</div></div>',
    f'<aside><h3>Most read</h3>{LINKS}</aside>',
    f'<div class="sidebar widget"><h3>Topics</h3>{LINKS}</div>',
    '<div class="ad">Buy new shoes today.</div>',
    '<div class="ads advert advertisement"><p>Cheap flights.</p></div>',
    '<div class="sponsored promo promotion"><p>Our partner offers more.</p></div>',
    '<div class="cookie cookies consent notice"><p>We use cookies.</p></div>',
    '<div id="privacy" class="popup modal overlay alert"><p>Please agree.</p></div>',
    '<form><p>Your address</p><label>Name</label><fieldset>Send</fieldset></form>',
    '<div class="newsletter subscribe signup"><p>Get our letter.</p></div>',
    '<section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I liked it.</p></div></section>',
    '<div class="comment-list responses replies"><ol><li><p>So did I.</p></li></ol></div>',
    f'<div class="related recommended more"><h3>Read on</h3>{LINKS}</div>',
    f'<div class="share social sharing">{LINKS}</div>',
    f'<div class="breadcrumb breadcrumbs">{LINKS}</div>',
    f'<div class="tags pagination pager">{LINKS}</div>',
)


def labelled_pages() -> list[list[tuple[str, int]]]:
    """Every article frame with every text, each page with other parts around
    the article and one within it, in turn."""
    pages, turn = [], 0
    for opening, closing in ARTICLES:
        for text in TEXTS:
            part = lambda i: (BESIDE[(turn + i) % len(BESIDE)], 0)
            pages.append([("<html><body>", 0), ('<div class="page wrapper container">' if turn % 2 else "", 0), part(0), part(5), part(10),
                          (opening + text, 1), part(7), ("<p>One more thing.</p>" + closing, 1), part(15), part(3), ("</body></html>", 0)])
            turn += 1
    return pages


# Frames whose names say nothing, and sentences that lengthen the articles in them.
PLAIN = (("<div>", "</div>"), ("<section>", "</section>"), ("<div><div>", "</div></div>"), ("<table><tr><td>", "</td></tr></table>"),
         ('<div class="x7 row">', "</div>"), ("", ""), ("", ""), ("", ""), ("", ""))
LONGER = "<p>The day was clear. Nobody had come this way for weeks. Two of them stayed behind. It took an hour.</p>"


def plain_pages() -> list[list[tuple[str, int]]]:
    """Pages whose articles have no telling name, or no frame at all; on every other page
    the parts around the article have none either."""
    pages, turn = [], 0
    for opening, closing in PLAIN:
        body = ("<html><body>", 0 if opening else 1)
        for text in TEXTS:
            beside = [BESIDE[(turn + i) % len(BESIDE)] for i in (0, 5, 10, 15, 3)]
            if turn % 2:
                beside = [re.sub(r"<div [^>]*>", "<div>", re.sub(r"<(/?)(?:nav|header|footer|aside|section)\b[^>]*>", r"<\1div>", part)) for part in beside]
            parts = [(part, 0) for part in beside]
            text += LONGER * (turn % 7)
            if turn // 2 % 2 and not opening:  # the text stands in the page's body itself
                text = re.sub("</?p>", "<br>", text)
            pages.append([body, *parts[:3], (opening + text + closing, 1), *parts[3:], ("</body></html>", 0)])
            turn += 1
    return pages
