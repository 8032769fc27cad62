"""Made-up web pages with known article text, to train the block labeller on.

A page is put together from regions as sites use them, in varying order, with the element names and class names that
sites give them, or none.  Words are invented, so only markup, form, stock phrases and context tell regions apart.
"""

from __future__ import annotations

import random

import numpy as np

from gapwise.llm.html_blocks import Block, blocks

#: Marks article text in a practice page; taken out again before training.
MARK = "\ue000"

# Element names and class names of each region that isn't the article.
AROUND = {
    "top": ("header div", "header masthead site-header top branding logo topbar title-bar"),
    "menu": ("nav nav div ul", "nav menu navbar navigation breadcrumb breadcrumbs tabs links main-menu categories"),
    "side": ("aside aside div section", "sidebar side widget related popular recommended trending more-stories tags author-box rail secondary"),
    "notice": ("div div section aside", "notice cookie cookies consent alert gdpr popup modal message warning privacy banner paywall"),
    "advert": ("div div aside section", "ad ads advert advertisement sponsor sponsored promo promotion ad-slot banner-ad teaser commercial"),
    "form": ("form form div", "form newsletter subscribe signup search login contact register feedback"),
    "comments": ("section div div ol", "comments comment-list comment discussion replies responses reader-comments thread disqus reactions"),
    "footer": ("footer footer div", "footer bottom legal copyright site-footer colophon imprint footer-links"),
}
ARTICLE = ("article article article main main div div section td", "article content post entry story article-body post-content entry-content main-text text body-text page-content")
WRAPPERS = ("div section main body", "page wrapper container site outer layout row col inner grid")
# Endings of class names that say nothing about the region.
NEUTRAL = "-container -wrapper -box -area -inner -block -outer -1 __main --wide _content"
# What such regions say on many sites.
PHRASES = {
    "top": "Home|Skip to content|Sign in|The Daily|Welcome",
    "menu": "Home|News|About|Contact|Sport|Blog|Products|Archive|Help|Accueil|Startseite|Inicio",
    "side": "Related articles|Most read|Popular|Tags|Share this|Follow us|About the author|Read more",
    "notice": "We use cookies to improve this site.|Accept all|This site uses cookies|Please enable JavaScript.|Log in to continue reading.",
    "advert": "Advertisement|Sponsored|Buy now|Anzeige|Publicité|Publicidad|Save 20 % today!",
    "form": "Your e-mail|Subscribe|Search|Send|Name|Password|Sign up for our newsletter",
    "comments": "Comments|Leave a reply|3 comments|Reply|Report|Kommentare|Commentaires|Comentarios|says:|Show more comments",
    "footer": "© 2024|All rights reserved.|Privacy policy|Terms of use|Imprint|Contact us|Powered by",
}
BEFORE, AFTER = ("top", "menu", "notice", "advert", "form", "side"), ("side", "advert", "comments", "form", "notice", "footer", "menu")


class Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.parts = [a + b for a in "b d f g k l m n p r s t v w th ch é ö".split() for b in "a e i o u an er in on ou".split()]

    def one(self, choices: str, by: str | None = None) -> str:
        return self.draw.choice(choices.split(by))

    def chance(self, share: float) -> bool:
        return self.draw.random() < share

    def words(self, low: int, high: int, mark: str = "") -> str:
        text = " ".join("".join(self.draw.choices(self.parts, k=self.draw.randint(1, 3))) for _ in range(self.draw.randint(low, high)))
        return mark + text.capitalize()

    def sentences(self, low: int, high: int, mark: str = "") -> str:
        return mark + " ".join(self.words(1, 18) + self.one(". . . . ! ? %%% &amp;") for _ in range(self.draw.randint(low, high)))

    def element(self, elements: str, names: str, inner: str, named: float = 0.85) -> str:
        tag = self.one(elements)
        extra = self.one(NEUTRAL) if self.chance(0.4) else ""
        name = f' {self.one("class class id")}="{self.one(names)}{extra}"' if self.chance(named) else ""
        return f"<{tag}{name}>{inner}</{tag}>"

    def links(self, region: str) -> str:
        items = [f'<a href="/x">{self.one(PHRASES[region], "|") if self.chance(0.3) else self.words(1, 4)}</a>' for _ in range(self.draw.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.chance(0.7) else " | ".join(items)

    def region(self, region: str) -> str:
        """One region beside the article."""
        phrase = self.one(PHRASES[region], "|")
        prose = self.sentences(1, 5)
        tag = self.one("p p div span")
        told = f"<{tag}>{prose}</{tag}>" if self.chance(0.6) else prose
        if region == "menu":
            inner = self.links(region)
        elif region == "comments":
            each = [f"<{t}{c}><b>{self.words(1, 2)}</b><p>{self.sentences(1, 6)}</p></{t}>" for t, c in [(self.one("div li article"), self.one('| class="comment"| class="reply"', "|"))] for _ in range(self.draw.randint(1, 6))]
            inner = f"<h3>{phrase}</h3>" * self.chance(0.7) + "".join(each)
        elif region == "form":
            inner = f"<p>{prose}</p>" * self.chance(0.4) + f"<label>{phrase}</label><input><button>{self.one(PHRASES[region], '|')}</button>"
        elif region == "footer":
            inner = self.one("&copy; |© ||", "|") + (self.links(region) if self.chance(0.4) else told) + f" {phrase}" * self.chance(0.5)
        elif region == "top":
            inner = f"<{(t := self.one('h1 h2 div p a'))}>{self.words(1, 4)}</{t}>" + f"<p>{self.words(2, 8)}</p>" * self.chance(0.4)
        elif region == "side" and self.chance(0.6):
            inner = f"<h3>{phrase}</h3>{self.links(region)}"
        else:
            inner = f"<h4>{phrase}</h4>" * self.chance(0.3) + told
        clear = region in ("comments", "side", "advert", "notice")
        return self.element(*AROUND[region], inner, 1.0 if clear else 0.85)

    def article(self) -> str:
        """The article, now and then with an advert or a box of links inside."""
        title = self.words(1, 12, MARK)
        head = f"<h1>{title}</h1>"
        inner = [self.one("<header>|<div>", "|") + head + "</header></div>" if self.chance(0.2) else head] if self.chance(0.85) else []
        for _ in range(self.draw.randint(1, 3) if self.chance(0.4) else self.draw.randint(3, 24)):
            kind = self.draw.random()
            if kind < 0.75:
                text = self.words(1, 3, MARK) + "." if self.chance(0.15) else self.sentences(1, 8, MARK)
                inner.append(f"<p><b>{text}<br>" if self.chance(0.1) else f"<p>{text}</p>")
            elif kind < 0.82:
                inner.append(f"<h2>{self.words(1, 7, MARK)}</h2>")
            elif kind < 0.87:
                inner.append("<ul>" + "".join(f"<li>{self.words(1, 12, MARK)}</li>" for _ in range(self.draw.randint(2, 5))) + "</ul>")
            elif kind < 0.94:
                tag = self.one("blockquote pre figcaption td div")
                inner.append(f"<{tag}>{self.sentences(1, 3, MARK)}</{tag}>")
            else:
                inner.append(self.region(self.one("advert side form notice")))
        return "".join(inner) if self.chance(0.15) else self.element(*ARTICLE, "".join(inner), 0.6)

    def page(self) -> str:
        around = 0.0 if self.chance(0.12) else 0.45
        before = [self.region(r) for r in BEFORE if self.chance(around)]
        after = [self.region(r) for r in AFTER if self.chance(around)]
        body = "".join([*before, self.article(), *after])
        for _ in range(self.draw.randint(0, 2)):
            body = self.element(*WRAPPERS, body, 0.6)
        return f"<html><head><title>x</title></head><body>{body}</body></html>"


def practice(count: int, seed: int) -> tuple[list[list[Block]], list[np.ndarray]]:
    """``count`` pages as blocks, and for each block whether it belongs to the article."""
    writer, pages, labels = Writer(seed), [], []
    for _ in range(count):
        page = blocks(writer.page())
        labels.append(np.array([MARK in b.text for b in page]))
        for b in page:
            b.text = b.text.replace(MARK, "") or "x"
        pages.append(page)
    return pages, labels
