"""Handwritten HTML pages held out from training. All content is fictional."""

TITLE = "Harbor bridge reopens after two years of repairs"
PARAGRAPHS = [
    "The old harbor bridge opened to traffic on Monday, ending a closure that had split the town "
    "in two and tripled the time that it takes to reach the hospital.",
    "Engineers replaced every one of the forty cables & most of the deck. The work cost less than "
    "planned, because the towers turned out to be sound.",
    "Shop owners were relieved.",
    "A ferry that was hired for the closure will keep running until the end of the summer, when "
    "the council is to decide whether enough people use it.",
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])

_BODY = "".join(f"<p>{text.replace('&', '&amp;')}</p>\n" for text in PARAGRAPHS)
_STORY = f"<h1>{TITLE}</h1>{_BODY}"
_MENU = "".join(
    f'<li><a href="/{x}">{x}</a></li>' for x in ("World", "Town", "Sport", "Weather")
)
_COMMENT_TEXTS = [
    "I drove across this morning and it felt strange after all this time. Well done to the crews.",
    "They should have built a tunnel instead, as I said at the meeting three years ago.",
]
_SEMANTIC_COMMENTS = "".join(
    f'<div class="comment"><span class="author">reader{n}</span><p>{text}</p></div>'
    for n, text in enumerate(_COMMENT_TEXTS)
)
_OBFUSCATED_COMMENTS = "".join(
    f'<div class="zq81"><div><a href="/u/{n}">reader{n}</a></div><p>{text}</p></div>'
    for n, text in enumerate(_COMMENT_TEXTS)
)
_ABOUT = (
    "We are a small paper that has covered the coast and its towns for ninety years."
)
_LEGAL = "&copy; The Coast Courier. No part of this site may be copied."

PAGES = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Courier</title><style>p {{}}</style>
        <script>var end = "</p>";</script></head><body>
        <header><h1>The Coast Courier</h1><nav><ul>{_MENU}</ul></nav></header>
        <main><article>{_STORY}</article>
        <section id="comments"><h2>What readers say</h2>{_SEMANTIC_COMMENTS}</section></main>
        <aside><h3>Who we are</h3><p>{_ABOUT}</p></aside><footer>{_LEGAL}</footer></body></html>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieBanner">This site stores small
        files on your device.</div><div class="navbar"><ul>{_MENU}</ul></div>
        <div id="content"><div class="post">{_STORY}</div>
        <div class="comments">{_SEMANTIC_COMMENTS}</div></div>
        <div class="sidebar"><p>{_ABOUT}</p></div><div class="footer">{_LEGAL}</div>""",
    "meaningless names": f"""<div class="xk1"><ul>{_MENU}</ul></div>
        <div class="pw7"><div class="rr2">{_STORY}</div><div class="mm4">{_OBFUSCATED_COMMENTS}</div>
        </div><div class="tt9">{_LEGAL}</div>""",
    "table": f"""<table><tr><td><ul>{_MENU}</ul><td>{_STORY}<tr><td colspan=2>{_LEGAL}</table>""",
    "insets": f"""<nav><ul>{_MENU}</ul></nav><article><header><h1>{TITLE}</h1></header>
        {_BODY.replace("</p>", '</p><div class="ad">Cheap flights to the sun, today.</div>', 2)}
        <form><label>Get our stories by mail</label><input><button>Send</button></form>
        <div class="share"><a href="/s">Share</a> <a href="/p">Print</a></div>
        <section class="comments">{_SEMANTIC_COMMENTS}</section></article>""",
    "misleading wrappers": f"""<form id="aspnetForm"><nav><ul>{_MENU}</ul></nav>
        <div class="layout with-sidebar"><article class="post tag-ads has-comments">{_STORY}
        </article><aside>{_ABOUT}</aside></div><footer>{_LEGAL}</footer></form>""",
    "no end tags": f"""<html><body><nav><ul>{_MENU.replace("</li>", "")}</ul></nav>
        <article>{_STORY.replace("</p>", "")}""",
    "nothing else": _STORY,
}
