"""Synthetic HTML pages modelled on real websites.

Each expected main-content block is annotated with double square brackets.
"""

import re

FIRST_PARAGRAPH = "The council voted on Tuesday to close the swing bridge for the whole of next winter."
SECOND_PARAGRAPH = "Engineers found that four of its six bearings had rusted through, and parts take months."
THIRD_PARAGRAPH = (
    "Until then, buses will go round by the ring road, which adds a quarter of an hour."
)
BOILERPLATE_TEXT = "My grandfather worked on that bridge, and he always said that it would outlast the town."
BODY = f"<p>[[{FIRST_PARAGRAPH}]]</p><p>[[{SECOND_PARAGRAPH}]]</p><p>[[{THIRD_PARAGRAPH}]]</p>"
NAV_ITEMS = "<li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/c>Contact</a></li>"

COMMENT = f'<li><article class="comment-body"><footer>Ann</footer><p>{BOILERPLATE_TEXT}</p></article>'
TEASER = f"<article><h3><a>Ferry late</a></h3><p>{BOILERPLATE_TEXT}</p></article>"

# The model was tuned to fix its errors on these pages, so they cannot measure its accuracy.
DEV_PAGES = {
    "blog with widgets": f"""<div id="page" class="site"><a class="skip-link" href="#c">Skip to
        content</a><header id="masthead"><p class="site-title"><a>Harbour Notes</a></p><nav><ul>
        {NAV_ITEMS}</ul></nav></header><div id="primary"><main><article class="post-7 hentry
        tag-social"> <h1 class="entry-title">[[Bridge to close]]</h1><div
        class="entry-content">{BODY}</div> </article><nav class="post-navigation"><a>Previous
        post</a></nav></main></div> <div id="secondary" class="widget-area"><section
        class="widget"><h2>About me</h2> <p>{BOILERPLATE_TEXT}</p></section></div><footer
        id="colophon">Proudly made by hand</footer></div>""",
    "newspaper": f"""<div
        class="ad-top-billboard">Advertisement</div><header><ul>{NAV_ITEMS}</ul></header>
        <article><h1>[[Bridge to close]]</h1><p class="standfirst">[[Traders fear a lost
        season]]</p> <figure><img><figcaption>[[The bridge in 1962]]</figcaption></figure><div
        itemprop="articleBody">{BODY}<aside class="pullout"><a>Read more: ferry late</a></aside>
        </div></article><section class="most-read"><h2>Most
        read</h2><ol>{NAV_ITEMS}</ol></section>""",
    "manual": f"""<div class="related" role="navigation"><ul>{NAV_ITEMS}</ul></div><div
        class="document"> <div class="body" role="main"><section id="sharing-state"><h1>[[Sharing
        state]]</h1> <p>[[{FIRST_PARAGRAPH}]]</p><div class="highlight"><pre>[[x = 1 <span class="comment">#
        start</span>]]</pre> </div><section
        id="search"><h2>[[Search]]</h2><p>[[{SECOND_PARAGRAPH}]]</p></section></section></div></div> <div
        class="footer">Last updated in May.</div>""",
    "encyclopedia": f"""<div id="head"><ul>{NAV_ITEMS}</ul></div><div id="content"><h1>[[Swing
        bridge]]</h1> <div id="bodyContent"><p>[[A <a>swing bridge</a> turns on a <a>pivot</a> to
        let <a>ships</a> pass.]]</p><h2>[[History]]</h2>{BODY}</div></div><div
        id="panel"><h3>Tools</h3><ul>{NAV_ITEMS}</ul> </div><div id="footer"><ul><li>This page was
        last edited in May.</li></ul></div>""",
    "recipe": f"""<nav><ul>{NAV_ITEMS}</ul></nav><main><div class="recipe recipe-cookies"><h1>[[Oat
        cookies]]</h1><p>[[These keep for a week in a tin.]]</p><h2>[[Ingredients]]</h2><ul
        class="ingredients"><li>[[200 g oats]]<li>[[100 g butter]]<li>[[1
        egg]]</ul><h2>[[Method]]</h2> <ol><li>[[Melt the butter and stir in the rest.]]<li>[[Bake
        for twelve minutes.]]</ol></div> </main><footer><p>All recipes are tested
        twice.</p></footer>""",
    "paper": f"""<header><a>Journal of Bridges</a></header><article><h1>[[Corrosion in
        bearings]]</h1> <section
        id="abstract"><h2>[[Abstract]]</h2><p>[[{FIRST_PARAGRAPH}]]</p></section><section id="results">
        <h2>[[Results]]</h2><table><tr><th>[[Year]]<th>[[Loss]]<tr><td>[[1990]]<td>[[2
        mm]]</table> </section><section
        id="discussion"><h2>[[Discussion]]</h2><p>[[{SECOND_PARAGRAPH}]]</p></section></article> <footer>ISSN
        0000-0000</footer>""",
    "old table layout": f"""<table width=100%><tr><td colspan=2><font size=5>Town Crier</font><tr>
        <td valign=top><a>Home</a><br><a>News</a><br><a>Links</a><td><h2>[[Bridge to
        close]]</h2>{BODY} <tr><td colspan=2><small>Best viewed at 800x600</small></table>""",
    "utility classes": f"""<div class="sticky top-0 flex
        border-b"><a>Home</a><a>Posts</a><a>About</a> </div><div class="mx-auto max-w-2xl"><h1
        class="text-3xl font-bold">[[Bridge to close]]</h1> <div class="mt-4
        space-y-2">{BODY}</div></div><div class="border-t text-sm">© 2024</div>""",
    "generated names": f"""<div id="root"><div class="css-1x9a"><a>Home</a><a>Sign
        in</a></div><div class="css-8kq2"><article class="css-77fa"><div
        class="css-0"><h1>[[Bridge to close]]</h1></div> <section
        class="css-3">{BODY}</section></article></div><div class="css-91z"><h2>More from us
        </h2><div><a>Ferry late again</a></div><div><a>Pier reopens</a></div></div></div>""",
    "block and element names": f"""<div class="site-header"><ul
        class="site-header__list">{NAV_ITEMS}</ul> </div><div class="story"><h1
        class="story__headline">[[Bridge to close]]</h1><div class="story__share"><a>Post</a>
        <a>Mail</a></div><div class="story__body">{BODY}</div></div> <div
        class="site-footer">Printed on recycled pixels.</div>""",
    "French": f"""<div id="entete"><ul>{NAV_ITEMS}</ul></div><div id="contenu"><h1>[[Le pont
        ferme]]</h1> <div class="texte">{BODY}</div><div class="pub">Achetez un
        bateau.</div></div><div id="commentaires"><div><b>Anne</b><p>{BOILERPLATE_TEXT}</p></div></div><div
        id="pied">Mentions</div>""",
    "Japanese": f"""<header><ul>{NAV_ITEMS}</ul></header><div id="main"><h1>[[橋の通行止め]]</h1>
        <p>[[来年の冬、橋は通れません。]]</p><p>[[バスは環状線を回ります。]]</p></div><div id="side">
        <h3>人気の記事</h3><ul>{NAV_ITEMS}</ul></div><footer>無断転載を禁じます。</footer>""",
    "press release": f"""<div class="navbar"><ul>{NAV_ITEMS}</ul></div><div class="container"><div
        class="row"><div class="col-md-8"><h1>[[Statement on the bridge]]</h1><p>[[12 May
        2024]]</p> {BODY}</div><div class="col-md-4"><div class="card"><h4>Other
        statements</h4><ul>{NAV_ITEMS}</ul> </div></div></div></div>""",
    "privacy policy": f"""<nav><ul>{NAV_ITEMS}</ul></nav><main class="legal"><h1>[[Privacy
        policy]]</h1> <p>[[{FIRST_PARAGRAPH}]]</p><h2 id="cookies">[[Cookies]]</h2><p>[[{SECOND_PARAGRAPH}]]</p><h2
        id="advertising">
        [[Advertising]]</h2><p>[[{THIRD_PARAGRAPH}]]</p></main><footer><ul>{NAV_ITEMS}</ul></footer>""",
    "questions and answers": f"""<header><ul>{NAV_ITEMS}</ul></header><main><h1>[[Common
        questions]]</h1> <details><summary>[[When does it
        close?]]</summary><p>[[{FIRST_PARAGRAPH}]]</p></details><details>
        <summary>[[Why?]]</summary><p>[[{SECOND_PARAGRAPH}]]</p></details></main><footer>Help desk</footer>""",
    "poem": f"""<div class="menu"><ul>{NAV_ITEMS}</ul></div><div class="poem"><h1>[[Low tide]]</h1>
        <p>[[The boats lie down<br>like tired dogs]]</p><p>[[and wait<br>for the moon]]</p></div>
        <div class="copyright">All poems belong to their authors</div>""",
    "threaded comments": f"""<nav><ul>{NAV_ITEMS}</ul></nav><article><h1>[[Bridge to close]]</h1>
        <p>[[{FIRST_PARAGRAPH}]]</p></article><div id="comments"><h2>12 thoughts</h2><ol class="comment-list">
        {COMMENT * 12} </ol> <div id="respond"><form><p>Your address stays
        private.</p><textarea></textarea></form></div> </div>""",
    "consent wall": f"""<div role="dialog" class="cmp-container"><h2>We value your privacy</h2>
        <p>{BOILERPLATE_TEXT}</p><button>Accept</button></div><header><ul>{NAV_ITEMS}</ul></header><main><article>
        <h1>[[Bridge to close]]</h1>{BODY}</article></main>""",
    "adverts between paragraphs": f"""<article><h1>[[Bridge to close]]</h1><p>[[{FIRST_PARAGRAPH}]]</p><div
        id="div-gpt-ad-1"><span>Advertisement</span></div><p>[[{SECOND_PARAGRAPH}]]</p><div
        class="sponsored-link"> <a>You won't believe these
        boats</a></div><p>[[{THIRD_PARAGRAPH}]]</p></article>""",
    "live report": f"""<nav><ul>{NAV_ITEMS}</ul></nav><main><h1>[[The vote as it happened]]</h1><div
        class="update"><h3>[[10:02]]</h3><p>[[{FIRST_PARAGRAPH}]]</p></div><div
        class="update"><h3>[[10:40]]</h3>
        <p>[[{SECOND_PARAGRAPH}]]</p></div></main><footer>Corrections</footer>""",
    "interview": f"""<div id="top"><a>Home</a> | <a>Archive</a></div><div id="article"><h1>[[Ten
        minutes with the engineer]]</h1><dl><dt>[[How bad is it?]]<dd>[[{SECOND_PARAGRAPH}]]<dt>[[And the
        buses?]] <dd>[[{THIRD_PARAGRAPH}]]</dl></div><div id="bottom">Write to the editor.</div>""",
    "bare page": f"<h1>[[Notes on the bridge]]</h1>{BODY}<hr><address>webmaster, 1999</address>",
    "search page": f"""<header><ul>{NAV_ITEMS}</ul></header><main><form role="search"><label>Search
        this site <input></label><button>Go</button></form></main><footer>Terms of
        use</footer>""",
    "registration": f"""<div class="navbar"><ul>{NAV_ITEMS}</ul></div><div
        class="container"><form><h2>Create an
        account</h2><div><label>Name</label><input></div><div><label>Address</label><input><small>We
        never share it.</small></div><p>By going on you accept our
        <a>terms</a>.</p></form></div>""",
    "hero title": f"""<header class="site"><ul>{NAV_ITEMS}</ul></header><main><section class="hero">
        <h1>[[Bridge to close]]</h1></section><section class="copy">{BODY}</section><section
        class="newsletter"><h2>Stay in touch</h2><form><input></form></section></main>""",
    "site name as title": f"""<div id="header"><h1><a>Harbour Notes</a></h1><p>Just another
        weblog</p> </div><div id="content"><div class="post"><h2>[[Bridge to close]]</h2><div
        class="entry">{BODY} </div></div></div><div id="sidebar"><ul>{NAV_ITEMS}</ul></div>""",
    "teasers as articles": f"""<main><article><h1>[[Bridge to
        close]]</h1>{BODY}</article><section><h2> You may also like</h2> {TEASER * 3}
        </section></main>""",
    "review with a quotation": f"""<ol class="breadcrumb">{NAV_ITEMS}</ol><article
        class="review"><h1>[[A history of the
        bridge]]</h1><p>[[{FIRST_PARAGRAPH}]]</p><blockquote><p>[[{SECOND_PARAGRAPH}]]</p></blockquote><ul
        class="pros"><li>[[Fine photographs]]<li>[[A good index]]</ul><div
        class="tags"><a>books</a> <a>history</a></div></article>""",
    "custom elements": f"""<app-root><app-header><ul>{NAV_ITEMS}</ul></app-header><app-article><h1>[[Bridge to
        close]]</h1>{BODY}</app-article><cookie-banner><p>This site stores small files.</p>
        </cookie-banner><app-footer><p>Made in the harbour.</p></app-footer></app-root>""",
    "public notice": f"""<div class="alert alert-warning">Our offices are shut on
        Monday.</div><header> <ul>{NAV_ITEMS}</ul></header><main id="main-content"><h1>[[Apply for a
        bridge pass]]</h1>{BODY} <div class="feedback"><p>Is this page useful?</p><a>Yes</a>
        <a>No</a></div></main>""",
}

# The model is never tuned on these.
HELD_OUT_PAGES = {
    "newsletter issue": f"""<div class="topbar"><a>Harbour Letter</a><a>Subscribe</a></div><div
        class="single-post"><article class="newsletter-post"><div class="post-header"><h1>[[Issue
        40]]</h1> <h3 class="subtitle">[[Bridges and buses]]</h3></div><div
        class="available-content"> <p>[[{FIRST_PARAGRAPH}]]</p><div class="subscription-widget-wrap"><p>Thanks
        for reading!</p><form><input></form></div> <p>[[{SECOND_PARAGRAPH}]]</p></div></article></div>""",
    "content system": f"""<header role="banner"><div class="region
        region-header"><ul>{NAV_ITEMS}</ul></div></header> <div class="layout-content"><h1
        class="page-title">[[Bridge to close]]</h1><div class="node node--type-news
        node--promoted"><div class="field field--name-body">{BODY}</div></div></div> <aside
        class="layout-sidebar-first"><p>{BOILERPLATE_TEXT}</p></aside>""",
    "release notes": f"""<nav class="docs-sidebar"><ul>{NAV_ITEMS}</ul></nav><div class="markdown">
        <h1>[[Changes]]</h1><h2>[[2.1]]</h2><ul><li>[[Faster start]]<li>[[Fixed a crash on exit
        (<a>#12</a>)]]</ul> <h2>[[2.0]]</h2><ul><li>[[New file format]]<li>[[Dropped old
        systems]]</ul></div><div class="edit-link"><a>Edit this page</a></div>""",
    "match report": f"""<header><ul>{NAV_ITEMS}</ul></header><div class="ticker"><a>City 2-0 Town</a>
        <a>Rovers 1-1 United</a></div><article><h1>[[Town hold on]]</h1><p>[[{FIRST_PARAGRAPH}]]</p><table
        class="stats">
        <tr><td>[[Shots]]<td>[[14]]<tr><td>[[Corners]]<td>[[6]]</table><p>[[{SECOND_PARAGRAPH}]]</p>
        </article>""",
    "list of ten": f"""<ul class="nav nav-pills">{NAV_ITEMS}</ul><div class="article"><h1>[[Top
        walks]]</h1> <div class="slide"><h2>[[1. The mole]]</h2><p>[[{FIRST_PARAGRAPH}]]</p></div><div
        class="ad-unit">Boots on sale</div> <div class="slide"><h2>[[2. The
        cliffs]]</h2><p>[[{SECOND_PARAGRAPH}]]</p></div></div>""",
    "Spanish": f"""<div class="barra"><ul>{NAV_ITEMS}</ul></div><div class="noticia"><h1>[[Cierra el
        puente]]</h1> <div class="cuerpo">{BODY}</div></div><div
        class="relacionadas"><h4>Relacionadas</h4><ul>{NAV_ITEMS}</ul></div> <div class="pie">Aviso
        legal</div>""",
    "Polish with remarks": f"""<div class="gora"><ul>{NAV_ITEMS}</ul></div><div
        class="tresc"><h1>[[Most]]</h1> {BODY}</div><div
        class="opinie"><div><span>Jan</span><p>{BOILERPLATE_TEXT}</p></div> <div><span>Ola</span><p>Zgadzam
        sie.</p></div></div>""",
    "story chapter": f"""<div class="links"><a>Previous</a> <a>Index</a> <a>Next</a></div><div
        class="chapter"><h2>[[Chapter 3]]</h2><p>[[“No.”]]</p><p>[[“Why
        not?”]]</p><p>[[{FIRST_PARAGRAPH}]]</p> <p>[[* * *]]</p><p>[[{SECOND_PARAGRAPH}]]</p></div><div
        class="links"><a>Previous</a> <a>Next</a></div>""",
    "job offer": f"""<header><a>Careers</a></header><main><h1>[[Bridge
        keeper]]</h1><section><h2>[[The role]]</h2><p>[[{FIRST_PARAGRAPH}]]</p></section><section><h2>[[You
        have]]</h2><ul><li>[[A head for heights]]
        <li>[[Patience]]</ul></section><form><h2>Apply</h2><label>Name
        <input></label></form></main>""",
    "accelerated page": f"""<amp-sidebar><ul>{NAV_ITEMS}</ul></amp-sidebar><header
        class="amp-wp-header"><a>Coast Post</a></header><article
        class="amp-wp-article"><h1>[[Bridge to close]]</h1><div
        class="amp-wp-article-content">{BODY}</div></article><amp-consent><p>May we track
        you?</p></amp-consent>""",
    "server form": f"""<form id="aspnetForm"><input type="hidden"><div
        id="ctl00_Header"><input><ul>{NAV_ITEMS}</ul> </div><div id="ctl00_MainContent"><h1>[[Bridge
        to close]]</h1>{BODY}</div><div id="ctl00_Footer">Town hall, High Street</div></form>""",
    "lesson": f"""<div class="course-nav"><ol>{NAV_ITEMS}</ol></div><div
        class="lesson"><h1>[[Levers]]</h1> <p>[[{FIRST_PARAGRAPH}]]</p><div class="admonition tip"><p>[[Try it
        with a ruler.]]</p></div><pre><code>[[F = m * a]]</code></pre><p>[[{SECOND_PARAGRAPH}]]</p></div><div
        class="pager"><a>Next lesson</a></div>""",
    "obituary": f"""<div class="menu-bar"><a>Home</a> <a>Notices</a></div><div
        class="obit"><h1>[[A. Keeper]]</h1> <div>[[{FIRST_PARAGRAPH}]]</div><div>[[{SECOND_PARAGRAPH}]]</div></div><div
        class="guestbook comments"><div>{BOILERPLATE_TEXT}</div></div>""",
    "two columns of text": f"""<nav><ul>{NAV_ITEMS}</ul></nav><article><h1>[[Bridge to
        close]]</h1><div class="row"> <div class="col left"><p>[[{FIRST_PARAGRAPH}]]</p></div><div class="col
        right"><p>[[{SECOND_PARAGRAPH}]]</p></div></div></article> <footer><p>{BOILERPLATE_TEXT}</p></footer>""",
    "footnotes": f"""<header><nav><ul>{NAV_ITEMS}</ul></nav></header><article><h1>[[On bridges]]</h1>
        <p>[[{FIRST_PARAGRAPH}<sup><a>1</a></sup>]]</p><p>[[{SECOND_PARAGRAPH}]]</p><div
        class="footnotes"><ol><li>[[Minutes of the council, p. 4.]]</ol></div></article>""",
    "many adverts": f"""<div class="leaderboard"><a>Win a
        car</a></div><nav><ul>{NAV_ITEMS}</ul></nav><div class="content"><h1>[[Bridge to
        close]]</h1><div class="ads">Loans.</div><p>[[{FIRST_PARAGRAPH}]]</p><ins
        class="adsbygoogle">Boats.</ins><p>[[{SECOND_PARAGRAPH}]]</p><div
        class="promo-box"><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "contact page": f"""<header><ul>{NAV_ITEMS}</ul></header><main><h1>[[Contact
        us]]</h1><p>[[{THIRD_PARAGRAPH}]]</p><form> <p>Your name <input></p><p>Your message
        <textarea></textarea></p></form></main>""",
    "photo essay": f"""<nav><ul>{NAV_ITEMS}</ul></nav><article><h1>[[The last
        swing]]</h1><figure><img> <figcaption>[[Dawn at the
        pivot.]]</figcaption></figure><figure><img><figcaption>[[The keeper locks
        up.]]</figcaption></figure></article><footer>Pictures by the staff</footer>""",
    "statute": f"""<div id="breadcrumbs"><a>Laws</a> / <a>1962</a></div><div
        id="viewer"><h1>[[Bridge Act]]</h1> <div class="provision"><h4>[[1.
        Closure]]</h4><p>[[{FIRST_PARAGRAPH}]]</p></div><div class="provision"><h4>[[2.
        Tolls]]</h4><p>[[{THIRD_PARAGRAPH}]]</p></div></div><div id="foot">Crown copyright</div>""",
    "sidebar in the article": f"""<article><header><h1>[[Bridge to close]]</h1></header><nav
        class="toc"> <ol>{NAV_ITEMS}</ol></nav>{BODY}<aside class="author-bio"><h4>About the
        author</h4><p>{BOILERPLATE_TEXT}</p></aside> <section id="disqus_thread"><a>Load
        remarks</a></section></article>""",
}


def unmarked(page: str) -> tuple[str, list[str]]:
    """Return the page's HTML without annotations, and its expected main-content blocks."""
    annotated_blocks = re.findall(r"(?s)\[\[(.*?)]]", page.replace("<br>", " "))
    text_blocks = [
        " ".join(re.sub("<[^>]*>", "", block).split()) for block in annotated_blocks
    ]
    return re.sub(r"\[\[|]]", "", page), text_blocks
