"""Small made-up pages whose main text is marked, to teach the usual parts of web pages.

An element with ``data-main="1"`` starts main text and one with
``data-main="0"`` ends it for everything inside.
"""

SENTENCES = ("The river rose quickly after the storm, and the town closed its two bridges. "
             "Nobody was hurt, but many cellars were flooded, as the mayor said on Monday.")
SHORT = "A second storm is expected soon, he added."


def _page(body: str) -> str:
    return f"<html><body>{body.replace('SENTENCES', SENTENCES).replace('SHORT', SHORT)}</body></html>"


LABELLED_PAGES = [_page(body) for body in [
    """<header data-main="0"><h1>City News</h1><p>News from all over the city, every day.</p></header>
    <nav data-main="0"><ul><li><a>Home</a></li><li><a>Sports</a></li></ul></nav>
    <main data-main="1"><article><h1>River floods the old town</h1><p>SENTENCES</p><p>SHORT</p>
    <h2>What comes next</h2><ul><li>SHORT</li><li>SENTENCES</li></ul>
    <aside data-main="0"><h3>Related</h3><p><a>SHORT</a></p></aside></article></main>
    <section class="comments" data-main="0"><h2>Comments</h2><div class="comment"><p>SENTENCES</p></div>
    <div class="comment"><p>SHORT</p></div></section>
    <footer data-main="0"><p>All rights reserved. Contact us by mail.</p></footer>""",
    """<div id="menu" class="menu" data-main="0"><a>Start</a> <a>About</a> <a>Archive</a></div>
    <div class="sidebar" data-main="0"><h3>About me</h3><p>SENTENCES</p><ul><li><a>May</a></li></ul></div>
    <div class="post content" data-main="1"><h2>A walk along the river</h2><div>SENTENCES</div><div>SHORT</div>
    <blockquote>SENTENCES</blockquote><p>SENTENCES</p></div>
    <div id="comments" data-main="0"><div class="reply">SENTENCES</div><div class="reply">SHORT</div></div>
    <div class="footer" data-main="0">Powered by a small blog engine. SHORT</div>""",
    """<div class="cookie notice" role="dialog" data-main="0"><p>SENTENCES</p><p>We use cookies.</p></div>
    <div class="ad advert" data-main="0"><p>Buy two pairs of boots and pay for one. SHORT</p></div>
    <div class="entry article text" data-main="1"><h1>Boots for wet days</h1><p>SENTENCES</p>
    <table><tr><td>Height</td><td>SHORT</td></tr></table><p>SHORT</p><div class="ad" data-main="0">SENTENCES</div>
    <p>SENTENCES</p></div>
    <form class="newsletter" data-main="0"><p>Sign up for our letter. SENTENCES</p><label>Name</label></form>
    <div class="share social related" data-main="0"><a>Share</a><p><a>SHORT</a></p></div>""",
    """<div class="header banner" data-main="0"><div>Open lectures</div><div>SHORT</div></div>
    <div class="wrapper"><div class="navigation breadcrumb" data-main="0"><a>Home</a><a>Lectures</a></div>
    <div class="body main" data-main="1"><h1>How rivers move</h1><p>SENTENCES</p><pre>speed = length / time</pre>
    <h3>Banks</h3><p>SHORT</p><ol><li>SENTENCES</li><li>SHORT</li></ol></div>
    <div class="widget promo" data-main="0"><h4>More lectures</h4><p>SENTENCES</p></div></div>
    <footer data-main="0"><div>SHORT</div><address>1 River Street</address></footer>""",
    """<article data-main="1"><p>SENTENCES</p><p>SENTENCES</p><p>SHORT</p></article>
    <aside data-main="0"><p>SENTENCES</p></aside><nav data-main="0"><p>SHORT</p></nav>
    <footer data-main="0">SENTENCES</footer>""",
    """<div data-main="1"><h1>Notes</h1><p>SENTENCES</p><p>SENTENCES</p><p>SHORT</p></div>
    <div data-main="0"><ul><li><a>One</a></li><li><a>Two</a></li><li><a>Three</a></li></ul></div>
    <form data-main="0"><p>SHORT</p></form><header data-main="0"><p>SENTENCES</p></header>""",
    """<div data-main="0"><ul><li><a>Home</a></li><li><a>Tests</a></li></ul></div>
    <div data-main="1"><h1>A tent for two</h1><div>SENTENCES</div><p>SENTENCES</p><h3>Weight</h3><p>SHORT</p>
    <table><tr><th>Weight</th><td>SHORT</td></tr><tr><th>Height</th><td>Low</td></tr></table>
    <ul><li>SENTENCES</li><li>SHORT</li></ul></div><div class="widget" data-main="0"><h4>More tests</h4><p>SHORT</p></div>
    <div class="notice" data-main="0"><p>SENTENCES</p></div><footer data-main="0"><p>SHORT</p></footer>""",
    """<div class="top nav" data-main="0"><a>Start</a></div><div class="story" data-main="1"><h2>Two bridges</h2>
    <p>SENTENCES</p><p>SHORT</p><blockquote>SENTENCES</blockquote><ol><li>SENTENCES</li></ol></div>
    <div class="promo" data-main="0"><h4>Read on</h4><p>SENTENCES</p></div>
    <form class="signup newsletter" data-main="0"><p>SENTENCES</p></form>""",
]]
