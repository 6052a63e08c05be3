"""Synthetic training pages for the block labeller: real text in random layouts with known labels.

Crawled pages are unlabelled, and those that mark up their article all have similar layouts.
Rendering their text in many other layouts trains the labeller to identify an article from tags,
from class names, or from page structure alone.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random
from string import ascii_lowercase

# Private-use character that prefixes each main content block until the labels are extracted.
MAIN_CONTENT_MARKER = "\ue000"

# Maps each page region to its semantic tags and its common class names.
REGIONS = {
    "article": (
        "article article main",
        "article post entry story content main text post-content entry-content article-body "
        "main-content story-body blog-post",
    ),
    "header": (
        "header",
        "header site-header masthead banner topbar branding logo top head",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination pager",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail complementary popular trending",
    ),
    "related": (
        "aside",
        "related related-posts recommended teaser more share social tags links",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    ),
    "notice": (
        "dialog aside",
        "cookie cookies consent notice gdpr alert popup modal disclaimer",
    ),
    "form": ("form", "search newsletter subscribe signup login respond form"),
    "comments": (
        "",
        "comments comment comment-list discussion responses replies reply feedback",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo",
    ),
}
NEUTRAL_NAMES = (
    "wrapper container page row col inner box layout site content main body".split()
)
BOILERPLATE_PHRASES = {
    "menu": "Home|About|Contact|News|Log in|Next|Previous|Privacy|Terms|Help|Skip to content",
    "sidebar": "About us|Archives|Categories|Most popular|Recent posts|Follow us",
    "related": "Related articles|Read more|Share this|You may also like|More stories",
    "advert": "Advertisement|Sponsored content|Buy now and save|Click here for a free trial",
    "notice": "We use cookies to improve your experience.|By continuing you accept our privacy "
    "policy.|Please enable JavaScript.",
    "form": "Subscribe to our newsletter|Your email address|Search|Leave a reply|Sign up",
    "comments": "Comments|3 comments|Reply|2 days ago|Reader comments|Anonymous says:",
    "footer": "© All rights reserved.|Copyright ©|Privacy policy · Terms of use|Powered by",
}


def generate_random_page(words: Sequence[str], rng: Random) -> str:
    """Generate a page from ``words``, with ``MAIN_CONTENT_MARKER`` in each article block."""
    return _LayoutGenerator(words, rng).page()


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._is_table = self._chance(0.12)
        self._tag_rate = 0 if self._is_table else rng.choice((0, 0, 0.5, 1, 1))
        self._name_rate = rng.choice((0, 0.5, 0.9, 1))

    def page(self) -> str:
        if self._chance(0.1):
            line = self._random.choice(("{}", "<p>{}</p>")).format(
                self._main_text(1, 12)
            )
            content = self._article_text() if self._chance(0.5) else line
            return self._region("article", content) if self._chance(0.6) else content
        if self._chance(0.03):
            return self._random.choice(
                (self._menu, self._footer, self._notice, self._sidebar)
            )()
        top = self._some(
            self._header, self._menu, self._notice, self._advert, self._form
        )
        before = self._some(
            self._menu, self._sidebar, self._advert, self._related, rate=0.15
        )
        article = (
            "" if self._chance(0.04) else self._region("article", self._article_text())
        )
        after = self._some(
            self._related, self._comments, self._form, self._advert, self._sidebar
        )
        columns = [
            self._wrapped(before + article + after, "main"),
            self._some(self._sidebar),
        ]
        self._random.shuffle(columns)
        bottom = self._some(self._footer, rate=0.85) + self._some(
            self._notice, rate=0.2
        )
        if self._is_table:
            return f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        page = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        # Some web frameworks wrap the whole page in a single form.
        return f"<form>{page}</form>" if self._chance(0.04) else page

    def _article_text(self) -> str:
        title = self._random.choice(("<h1>{}</h1>",) * 5 + ("<h2>{}</h2>", "", ""))
        if self._chance(0.15):
            title = f"<header{self._name(('entry-header', 'post-title', ''))}>{title}</header>"
        template = self._random.choice(
            ("<p>{}</p>",) * 6 + ("<div>{}</div>",) * 2 + ("{}<br><br>",)
        )
        body = self._several(
            lambda: self._article_part(template), self._random.choice((2, 6, 14))
        )
        ending = self._some(
            self._related, self._comments, self._footer, self._form, rate=0.08
        )
        return (
            title.format(self._main_text(2, 12))
            + self._wrapped(body, "section")
            + ending
        )

    def _article_part(self, template: str) -> str:
        def render_paragraph() -> str:
            return template.format(
                self._main_text(1, self._random.choice((6, 30, 60, 120)))
            )

        def render_items(tag: str) -> str:
            return self._several(lambda: f"<{tag}>{self._main_text(1, 14)}</{tag}>", 4)

        def render_inline_boilerplate() -> str:
            region = self._random.choice(
                ("advert", "related", "notice", "form", "sidebar")
            )
            return (
                self._region(region, self._line(region), is_declared=True)
                + render_paragraph()
            )

        level = self._random.choice(("h2", "h2", "h3", "h4"))
        rare_renderers = (
            lambda: f"<{level}>{self._main_text(1, 8)}</{level}>{render_paragraph()}",
            lambda: f"<section><{level}>{self._main_text(1, 8)}</{level}>{render_paragraph()}</section>",
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(("ul", "ol")), render_items("li")
            ),
            lambda: f"<blockquote>{self._random.choice((render_paragraph(), self._main_text(3, 40)))}"
            "</blockquote>",
            lambda: f"<pre>{self._main_text(2, 30)}</pre>",
            lambda: f"<table><tr>{render_items('th')}</tr><tr>{render_items('td')}</tr></table>",
            lambda: f"<figure><figcaption>{self._main_text(2, 14)}</figcaption></figure>",
            render_inline_boilerplate,
            render_inline_boilerplate,
        )
        return (
            self._random.choice(rare_renderers)()
            if self._chance(0.3)
            else render_paragraph()
        )

    def _main_text(self, min_words: int, max_words: int) -> str:
        text = MAIN_CONTENT_MARKER + self._text(min_words, max_words)
        if self._chance(0.15):
            return f"{text} <a>{self._text(1, 4)}</a> {self._text(1, max_words)}"
        tag = self._random.choice(("b", "strong", "em", "i", "span", "code", "font"))
        return f"<{tag}>{text}</{tag}>" if self._chance(0.1) else text

    def _header(self) -> str:
        brand = self._random.choice(
            ("<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "{}")
        )
        extras = self._some(
            self._menu, self._form, lambda: self._line("menu"), rate=0.3
        )
        return self._region("header", brand.format(self._text(1, 4)) + extras)

    def _menu(self) -> str:
        return self._region("menu", self._links("menu", 2))

    def _related(self) -> str:
        def render_teaser() -> str:
            tag = self._random.choice(("article", "div", "li"))
            return f"<{tag}><h3><a>{self._text(3, 9)}</a></h3><p>{self._text(6, 30)}</p></{tag}>"

        body = (
            self._several(render_teaser, 3)
            if self._chance(0.4)
            else self._links("related", 9)
        )
        return self._region("related", self._heading("related") + body)

    def _sidebar(self) -> str:
        def render_note() -> str:
            return self._heading("sidebar") + self._several(
                lambda: self._line("sidebar"), 2
            )

        parts = self._some(
            render_note, self._menu, self._related, self._advert, rate=0.3
        )
        return self._region("sidebar", parts or render_note())

    def _advert(self) -> str:
        return self._region("advert", self._line("advert"))

    def _notice(self) -> str:
        return self._region("notice", self._line("notice"))

    def _form(self) -> str:
        label = f"<label>{self._phrase('form', 4)}</label><input>"
        return self._region("form", self._heading("form") + self._line("form") + label)

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        attr = self._name(
            ("comment", "comment-body", "reply") if self._name_rate else ()
        )
        byline = self._random.choice(
            ("<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", "")
        )

        def render_comment() -> str:
            text = self._text(3, self._random.choice((15, 40, 100)))
            return f"<{tag}{attr}>{byline.format(self._phrase('comments', 3))}<p>{text}</p></{tag}>"

        return self._region(
            "comments", self._heading("comments") + self._several(render_comment, 5)
        )

    def _footer(self) -> str:
        links = self._some(lambda: self._links("menu", 2))
        return self._region(
            "footer", links + self._several(lambda: self._line("footer"), 2)
        )

    def _region(self, region: str, inner: str, is_declared: bool = False) -> str:
        """Wrap a region in a semantic or generic tag, optionally with a descriptive class name."""
        if (
            self._is_table
            and region in ("header", "article", "footer")
            and self._chance(0.5)
        ):
            return f"<td>{inner}</td>"
        tags, class_names = (options.split() for options in REGIONS[region])
        has_tag = bool(tags) and self._chance(
            self._tag_rate * (0.3 if region == "advert" else 1)
        )
        tag = self._random.choice(tags if has_tag else ("div", "div", "div", "section"))
        if has_tag and self._chance(0.6):
            return f"<{tag}>{inner}</{tag}>"
        has_region_class = is_declared or self._chance(self._name_rate)
        return f"<{tag}{self._name(class_names if has_region_class else ())}>{inner}</{tag}>"

    def _wrapped(self, inner: str, rare_tag: str = "div") -> str:
        while self._chance(0.35):
            tag = rare_tag if self._chance(0.4 * self._tag_rate) else "div"
            inner = f"<{tag}{self._name(NEUTRAL_NAMES if self._name_rate else ())}>{inner}</{tag}>"
        return inner

    def _name(self, class_names: Sequence[str]) -> str:
        fallback = self._random.choice(("", self._random.choice(ascii_lowercase)))
        return (
            f' class="{self._random.choice(class_names) if class_names else fallback}"'
        )

    def _links(self, region: str, max_words: int) -> str:
        template = self._random.choice(
            ("<li><a>{}</a></li>",) * 3 + ("<a>{}</a> ", "<a>{}</a> | ")
        )
        items = self._several(
            lambda: template.format(self._phrase(region, max_words)), 5
        )
        return f"<ul>{items}</ul>" if template.startswith("<li>") else items

    def _heading(self, region: str) -> str:
        tag = self._random.choice(("h2", "h3", "h4"))
        return f"<{tag}>{self._phrase(region, 4)}</{tag}>" if self._chance(0.5) else ""

    def _line(self, region: str) -> str:
        text = self._phrase(region, self._random.choice((8, 20, 50)))
        templates = (
            "{}",
            "{}",
            "<p>{}</p>",
            "<p>{}</p>",
            "<div>{}</div>",
            "<span>{}</span>",
        )
        return self._random.choice(templates).format(
            f"<a>{text}</a>" if self._chance(0.1) else text
        )

    def _phrase(self, region: str, max_words: int) -> str:
        if self._chance(0.3):
            return self._random.choice(BOILERPLATE_PHRASES[region].split("|"))
        return self._text(1, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        start = self._random.randrange(max(len(self._words) - count, 1))
        text = escape(" ".join(self._words[start : start + count]))
        return text + "." if count > 4 and self._chance(0.7) else text

    def _some(self, *renderers: Callable[[], str], rate: float = 0.4) -> str:
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(render() for render in shuffled if self._chance(rate))

    def _several(self, render: Callable[[], str], max_count: int) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, rate: float) -> bool:
        return self._random.random() < rate
