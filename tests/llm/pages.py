"""Synthetic web pages in several layouts, paired with their expected main text."""

import random

from tests.llm.corpus import generate_text

# Opening tag of each page section, by layout. The "bare" layout has no semantic tags or attribute hints.
LAYOUTS = {
    "semantic": {
        "top": "header",
        "menu": "nav",
        "notice": 'div role="alert"',
        "article": "article",
        "advert": 'div class="ad"',
        "side": "aside",
        "comments": 'section id="comments"',
        "bottom": "footer",
    },
    "named": {
        "top": 'div id="siteHeader"',
        "menu": 'div class="main-menu"',
        "notice": 'div class="cookie_notice"',
        "article": 'div class="post has-comments"',
        "advert": 'div class="sponsored"',
        "side": 'div class="sidebar"',
        "comments": 'div class="comment-list"',
        "bottom": 'div id="footer"',
    },
    "bare": dict.fromkeys(
        ["top", "menu", "notice", "article", "side", "comments", "bottom"],
        'div class="x1"',
    ),
}


def generate_page(seed: int, layout: str) -> tuple[str, str]:
    rng = random.Random(f"{layout} {seed}")
    tags = LAYOUTS[layout]

    def make_sentence(min_words: int, max_words: int) -> str:
        return (
            generate_text(rng.random(), rng.randint(min_words, max_words)).capitalize()
            + "."
        )

    def render_links(count: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{make_sentence(1, 4)}</a>' for n in range(count)
            )
            + "</ul>"
        )

    def render_section(name: str, content: str) -> str:
        return (
            f"<{tags[name]}>{content}</{tags[name].split()[0]}>" if name in tags else ""
        )

    blocks = [
        ("h1", make_sentence(3, 8)),
        *(("p", make_sentence(30, 90)) for _ in range(rng.randint(2, 6))),
    ]
    blocks += [
        ("h2", make_sentence(1, 4)),
        ("p", make_sentence(1, 3)),
        ("blockquote", make_sentence(5, 20)),
        ("p", make_sentence(20, 60)),
    ]
    html_blocks = [f"<{tag}>{content}</{tag}>" for tag, content in blocks]
    html_blocks.insert(3, render_section("advert", make_sentence(8, 20)))
    comments = "".join(
        f"<div><div><a>{make_sentence(1, 1)}</a></div><p>{make_sentence(8, 50)}</p></div>"
        for _ in range(3)
    )
    html = (
        f"<html><head><title>{make_sentence(3, 5)}</title></head><body>"
        f"{render_section('top', make_sentence(2, 4) + render_section('menu', render_links(6)))}{render_section('notice', f'<p>{make_sentence(15, 30)}</p>')}"
        f"<div>{render_section('article', ''.join(html_blocks))}{render_section('comments', comments)}</div>"
        f"{render_section('side', f'<h3>{make_sentence(1, 2)}</h3><p>{make_sentence(15, 40)}</p>{render_links(4)}')}"
        f"{render_section('bottom', f'<p>{make_sentence(5, 15)}</p>')}</body></html>"
    )
    return html, "\n\n".join(content for _, content in blocks)
