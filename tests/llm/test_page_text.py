"""Comments, forms and odd markup of made-up pages; time on long ones."""

from __future__ import annotations

import random
import time

import pytest

from tick_signals.llm.html_extraction import main_text, minimum_cut

ARTICLE = ["A title", *(" ".join(f"word{i}{k}" for i in range(40)) + "." for k in range(4))]
BODY = "".join(f"<p>{text}</p>" for text in ARTICLE)


def _thread(comments: int, words: int) -> str:
    return "".join(f"<div class=comment-body><b>Reader {n}</b><p>{' '.join(['really'] * words)} {n}.</p></div>" for n in range(comments))


@pytest.mark.parametrize("comments, words", [(12, 79), (40, 28), (20, 18), (200, 300)])
def test_threads_of_any_length_are_not_the_article(comments, words):
    thread = f"<div class=comments>{_thread(comments, words)}</div>"
    for page in (f"<article>{BODY}</article>{thread}", f"<article>{BODY}{thread}</article>", f"<div class=post>{BODY}</div><section id=comment-list>{thread}</section>"):
        assert main_text(f"<body>{page}</body>") == "\n\n".join(ARTICLE)


def test_long_sidebars_are_not_the_article():
    widgets = "".join(f"<p>{' '.join(['elsewhere'] * 79)} {n}.</p>" for n in range(12))
    assert main_text(f'<body><article>{BODY}</article><div class="sidebar">{widgets}</div></body>') == "\n\n".join(ARTICLE)


def test_forms_go_unless_they_hold_the_page():
    form = "<form action=/join><p>Sign up for our weekly letter and never miss any of the stories that we write.</p><input name=mail><button>Join</button></form>"
    assert main_text(f"<body><article>{BODY}{form}</article></body>") == "\n\n".join(ARTICLE)
    assert main_text(f"<body><form id=page><p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p></form></body>") == "\n\n".join(ARTICLE[1:3])


def test_a_lone_quote_does_not_hide_the_end_of_a_tag():
    assert main_text(f"<article><p title=it's>{ARTICLE[1]}</p><p title='a > b'>{ARTICLE[2]}</p></article>") == "\n\n".join(ARTICLE[1:3])


def test_long_and_deep_pages_take_no_more_than_their_share_of_time():
    for page in ("<article>" + f"<p>{ARTICLE[1]}</p><p><a href=/>Read on</a></p>" * 4000, f"<div>{ARTICLE[1]}" * 5000):
        start = time.process_time()
        assert main_text(page)
        assert time.process_time() - start < 3


def test_cut_is_the_cheapest_labelling():
    chosen = random.Random(4)
    for _ in range(200):
        n = chosen.randint(1, 7)
        content, boilerplate = ([float(chosen.randint(0, 9)) for _ in range(n)] for _ in range(2))
        ties = [(a, b, float(chosen.randint(1, 5))) for a in range(n) for b in range(a) if chosen.random() < 0.5]
        cost = lambda keep: sum(b if k else c for k, c, b in zip(keep, content, boilerplate)) + sum(w for a, b, w in ties if keep[a] != keep[b])
        assert cost(minimum_cut(content, boilerplate, ties)) == min(cost([m >> i & 1 for i in range(n)]) for m in range(2**n))
