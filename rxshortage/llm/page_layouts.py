"""Made-up page layouts with known roles, to train the block labeller on.

Real pages carry no labels. A layout places headings, paragraphs and lists of an article
among menus, banners, adverts, forms and comments, under the element names and classes
that sites commonly use, or under none at all. The article's words come from real pages.
The other parts mix those with wording of their own, so that a notice or advert under the
article's own markup can be told by its words.
"""

from __future__ import annotations

import random

# Where the main text of a page usually stands; the last ones say nothing about it.
MARKED = ["article", "main", "main article", "div.content article", "article.post", "div.article-body", "div.post-content",
          "main div.entry-content", "section.article", "div#content", "div.story", "article div.text", "div#main-content"]
UNMARKED = ["", "", "div", "div", "div div", "section", "center", "table tr td"]
# Blocks inside an article.
TEXT = ["h1", "h2", "h3", "p", "p", "p", "p", "p b", "p i", "p span", "ul li", "ol li", "blockquote p", "pre", "table tr td",
        "div", "section p", "figure figcaption", "dl dd", "header h1"]
# Page parts that are not the article: where they stand and what they hold.
OTHER = ["nav ul li a", "nav a", "div.menu ul li a", "ul.nav li a", "header div.logo", "header p", "header nav a", "div.header",
         "footer", "footer p", "footer ul li a", "div.footer p", "div#footer", "aside p", "aside ul li a", "div.sidebar p",
         "div.sidebar ul li a", "div.widget h3", "div.related ul li a", "section.related h2", "div.breadcrumb a", "div.share a",
         "div.social ul li a", "div.pagination a", "div.copyright"]
ADVERT = ["div.ad", "div.ads p", "div.advert", "div.advertisement p", "div.banner", "div.sponsored p", "div.promo p"]
NOTICE = ["div.cookie-notice p", "div.notice", "div.notice p", "div.consent p", "div.alert p", "div.popup p"]
FORM = ["form label", "form p", "form button", "form.search label", "div.newsletter form p", "div.subscribe p",
        "div.login form label"]
COMMENT = ["section.comments p", "section.comments div.comment p", "div.comments div.comment", "div#comments ul li p",
           "ol.comment-list li p", "div.comment p", "div#respond", "div#respond p", "div.replies p", "div.reader-feedback p"]
# What such parts say, with a place to put real words in. Words that any text may use tell
# nothing and are avoided here.
WORDING = {
    "ADVERT": ["Buy now!", "Buy now and save 20 %", "Sponsored: {}", "Advertisement", "Limited offer, order today!", "Shop the sale now",
               "Get your free trial", "Free shipping", "Best price guaranteed, buy today", "Save 50 % on {} today",
               "Click here to order now", "Special offer: buy two, get three", "Achetez maintenant !", "Jetzt kaufen und sparen!",
               "Compra ahora y ahorra"],
    "NOTICE": ["We use cookies.", "We use cookies to improve your experience.", "The site uses cookies. Accept cookies?",
               "Accept our privacy policy to continue", "Please enable JavaScript", "Update your browser",
               "Accept our cookies and terms", "Nous utilisons des cookies.", "Wir verwenden Cookies.",
               "Usamos cookies."],
    "FORM": ["Your mail", "Your name", "Enter your email address", "Subscribe to our newsletter", "Sign up for free", "Log in", "Password",
             "Search the site", "Submit", "Send", "Sign in to your account"],
    "COMMENT": ["Great article!", "Great text, thanks!", "Thanks for sharing!", "I disagree, {}", "Leave a comment",
                "Reply", "Nice post, thank you", "{} says: great post!", "Anonymous wrote: {}", "Post a reply", "Merci !",
                "Danke für den Artikel!", "Gracias por el artículo"],
}
PLACES = {"ADVERT": ADVERT, "NOTICE": NOTICE, "FORM": FORM, "COMMENT": COMMENT}


def _path(text: str) -> list[str]:
    """Path tokens of a selector-like text: element names, and classes and ids in parts."""
    tokens = []
    for element in text.split():
        tag, _, name = element.replace("#", ".").partition(".")
        tokens += [tag, *("." + part for part in name.split("-") if part)]
    return tokens


def layout(chance: random.Random, phrases: list[str]) -> list[tuple[list[str], str, bool]]:
    """Blocks of one page in order: path tokens, text, and whether it is main text."""
    shell = ["html", "body", *chance.choice([[], [], ["div"], ["div", ".page"], ["div", ".wrapper"]])]
    words = lambda: chance.choice(phrases)
    short = lambda: " ".join(words().split()[:chance.choice([1, 2, 8, 40])])

    def said(role: str) -> str:
        return chance.choice(WORDING[role]).format(" ".join(words().split()[:3]))

    def others(count: int, inside: list[str]) -> list:
        blocks = []
        for _ in range(count):
            role = chance.choice([None, None, None, *PLACES])
            place = _path(chance.choice(PLACES.get(role, OTHER)))
            for _ in range(chance.choice([1, 1, 2, 4]) if place[-1] in ("a", "p", "label") else 1):
                blocks.append((inside + place, said(role) if role and chance.random() < 0.6 else short(), False))
        return blocks
    home = shell + _path(chance.choice(MARKED if chance.random() < 0.6 else UNMARKED))
    text = [(home + ["h1"], words(), True)] if chance.random() < 0.7 else []
    for _ in range(chance.choice([0, 1, 3, 6, 10])):
        text.append((home + _path(chance.choice(TEXT)), words() if chance.random() < 0.7 else short(), True))
        if chance.random() < 0.08:
            text += others(1, home)
        if chance.random() < 0.12:  # only its words set it apart
            text.append((home + chance.choice([["p"], ["p"], ["div"]]), said(chance.choice(list(PLACES))), False))
    return others(chance.randint(0, 4), shell) + text + others(chance.randint(0, 4), shell)
