"""Recall of personal data of irregular form on lines that aren't among the training lines.

All lines are made up; personal data stands in brackets with its kind."""

from __future__ import annotations

import re

from playlytics.llm.pii import learned_spans, pattern_spans, train_pii
from playlytics.llm.pii_examples import labelled_lines

LINES = """
My cell is [phone 773.555.0142] these days.
Phone [phone 312.555.0175] between nine and five.
Reach Ben on [phone 07700 900123] at home.
Her number: [phone 07700 900871]
Praxis, Tel. [phone 089/5550123]
Call [phone 040/555 0199] before ten.
The desk answers [phone (628) 555-0151].
You can text [phone 628-555-0177] as well.
new number [phone 2125550168] from May
Write to [email anna (at) example.org] for details.
Applications go to [email jobs(at)example.com] by Monday.
mail [email paul.k (at) post.example.net] soon
Or send it to [email kim@localhost] instead.
A scan from [ip 2001:db8:0:1::42] began at noon.
Address [ip 2001:db8::beef] does not answer.
The pool has [ip 192-0-2-44] in it.
requests of [ip 203-0-113-7] were slow
Paid by [card 4222222222222] in March.
card [card 3782 822463 10005] was used
Mail [email dora@mail.example.com] or call [phone +43 1 555 0123].
The meeting (at noon) has 12 guests.
In 2016 the town had 31255 people and 175 shops.
Model 900123 costs 07 euros more.
The ratio 089/555 was rounded.
It runs version 10.4.11 since 2008-05-28.
The match ended 192-44 after 2 days.
On 12/11/2018 at 14:05:33 the lights went out.
Page 113-7 has 203 lines.
The key is 3f:a2:9c:11:00:7b as printed.
ISBN 978-0-306-40615-7 is out of print.
Add 3.5 g of salt per 1000 ml.
Room 4.213 is on floor 4.
Ask for Ruth, [phone 614.555.0126], after lunch.
Voicemail at [phone 07700 900345] is full.
Werkstatt [phone 0711/5550190] is closed today.
Fax to [phone 9175550136] please
Her pager, [phone (305) 555-0188], was lost.
Questions? [email office (at) example.net]
Bills go to [email billing(at)mail.example.com] only.
Old login: [email root@intranet]
Packets from [ip 2001:db8:4::9] stopped.
Then [ip 2001:db8::7:21] joined.
The record for [ip 198-51-100-77] is old.
Seen at [ip 192-0-2-201] on Sunday.
I lost my card [card 5105 1051 0510 5100] yesterday.
They met (at last) in 1998.
The lens is 50/1.8 and weighs 186 g.
Take bus 614 to stop 0126.
Kernel 5.15.0 shipped on 31/10/2021.
The vote was 217-213 with 5 absent.
At 07:45:12 the alarm rang for 900 s.
Serial 8A-33-07 was stamped in 1971.
A box holds 12 x 345 screws.
"""


def test_personal_data_of_irregular_form():
    model = train_pii(labelled_lines())
    known = {text for text, _ in labelled_lines()}
    found = wanted = 0
    for line in LINES.strip().splitlines():
        text, marked = re.sub(r"\[\w+ ([^\]]*)\]", r"\1", line), set(re.findall(r"\[(\w+) ([^\]]*)\]", line))
        assert text not in known
        base = pattern_spans(text)
        more = [s for s in learned_spans([text], model)[0] if not any(s[0] < b and a < s[1] for a, b, _ in base)]
        got = {(kind, text[a:b]) for a, b, kind in base + more}
        assert got <= marked, "a false alarm"
        found, wanted = found + len(got), wanted + len(marked)
    assert wanted > 30 and found >= 0.9 * wanted
