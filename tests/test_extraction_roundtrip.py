import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from seasight.operators import offers

TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ &<>\"'ạệđ\t\n")), max_size=20)
MAYBE = st.one_of(st.none(), TEXT)


def _clean(t):
    if t is None:
        return None
    t = re.sub(r"\s+", " ", t).strip()
    return t or None


def _card(name, link, room, rating, price):
    # Made-up card markup for the test, in the card layout's structure.
    parts = ['<div data-testid="property-card" class="c">']
    if name is not None:
        parts.append(f'<div class="t"><div data-testid="title">{html.escape(name)}</div></div>')
    if link is not None:
        parts.append(f'<a data-testid="title-link" href="{html.escape(link, quote=True)}">See</a>')
    if rating is not None:
        parts.append(f'<div data-testid="review-score"><div>{html.escape(rating)}</div></div>')
    if room is not None:
        parts.append(f'<div data-testid="recommended-units"><div><h4>{html.escape(room)}</h4></div></div>')
    if price is not None:
        parts.append(f'<span data-testid="price-and-discounted-price">{html.escape(price)}</span>')
    parts.append("</div>")
    return "".join(parts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(MAYBE, st.one_of(st.none(), st.sampled_from(["/h/a.html?x=1&y=2", "https://s.test/b"])), MAYBE, MAYBE, MAYBE), max_size=6))
def test_cards_round_trip(cards):
    page = "<html><body><script>var x = '<div data-testid=\"property-card\">';</script>" + "".join(_card(*c) for c in cards) + "</body></html>"
    got = offers.card_offers(page)
    assert len(got) == len(cards)
    for (name, link, room, rating, price), row in zip(cards, got):
        assert row[0] == (_clean(name) or "Unknown")
        assert row[1] == link
        assert row[2] == _clean(room)
        assert row[3] == _clean(rating)
        assert row[4] == _clean(price)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), st.sampled_from(["1.250.000 ₫", "Hết phòng", "0 VND"]))), min_size=1, max_size=6))
def test_nearby_round_trip(blocks):
    # Made-up nearby-list markup: each block holds a name and, optionally, a price.
    body = "".join(
        '<div class="pdv__hotel"><div><h3 class="pdv__hotel--name">' + html.escape(n) + "</h3></div>"
        + (f'<div class="pdv__Price"><span>{p}</span></div>' if p is not None else "")
        + "</div>"
        for n, p in blocks
    )
    got = offers.nearby_offers("<html><body><section>" + body + "</section></body></html>")
    assert [r[0] for r in got] == [_clean(n) for n, _ in blocks]
    first_price = next((p for _, p in blocks if p is not None), None)
    for (_, p), row in zip(blocks, got):
        # A block without a price takes the first price found in the enclosing section.
        assert row[4] == (p if p is not None else first_price)
