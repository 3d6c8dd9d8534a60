"""A small labelled table of personal data in running text.

Every line is invented.  Personal data stands in brackets with its kind; the
other numbers show what is not personal data.
"""

from __future__ import annotations

import re

EXAMPLES = """
Write to [email anna.lee@mail.example.org] before Friday.
Her address is [email j.smith99@example.com], please keep it private.
Contact: [email info_desk+help@shop.example.net]
Send it to [email bob@example] or call later.
You can reach me under [email max.meier@post.example.de] every day.
mail [email t.r.jones@mail3.example.com] with your questions
Call me at [phone +1 (415) 555-0132] tonight.
Phone: [phone +44 20 7946 0958]
My number is [phone 415-555-0199], ask for Tom.
Tel. [phone (030) 555 0147] in the morning
fax [phone +49 30 5550 1470] or letter
Ring [phone 020 7946 0321] after noon.
Text [phone 555-0164] for the code.
New mobile: [phone +33 1 99 00 12 34].
The request came from [ip 192.0.2.17] at noon.
Blocked [ip 203.0.113.254] after three attempts.
host [ip 198.51.100.7] answered in time
User logged in from [ip 10.0.0.12] and left.
Server [ip 172.16.254.1] is down.
Card [card 4111 1111 1111 1111] was declined.
Pay with [card 5500-0000-0000-0004] and sign.
card number [card 340000000000009] expires soon
He typed [card 6011000000000004] twice.
Charge [card 4000 0000 0000 0002] for the order.
Reach the office on [phone 312.555.0181] until six.
tel [phone 650.555.0113], press two
Mobile [phone 07700 900456], no texts please
call [phone 07911 123456] first
Dial [phone 030/5550178] for the clinic.
Telefon [phone 0221/555 0143] or by post
phone [phone 4155550107] any time
Contact [phone (212) 555-0170] or write.
new phone [phone 6505550119] since June
my number was [phone 3125550104] then
The file has 1048576123 bytes in 7340 parts.
His account 8005550 was closed in 2011.
The old card [card 4000000000006] is void.
Mail [email tom (at) example.com] about the room.
write to [email lisa.b (at) mail.example.org] today
Ask [email sue(at)example.net] for a copy.
Problems? [email help (at) example.org]
Address: [email kurt (at) post.example.com]
contact [email info(at)shop.example.com] for prices
Traffic from [ip 2001:db8::17] was dropped.
The host [ip 2001:db8:85a3::8a2e:370:7334] is new.
Router [ip 2001:db8::1a2b] sends nothing.
We saw [ip 2001:db8::cafe] again.
Only [ip 10-1-2-33] was left over.
The lab has [ip 172-16-0-8] for tests.
ping [ip fe80::1c2f:9aff] failed
Reverse name of [ip 198-51-100-23] is missing.
logged in from [ip 203-0-113-99] twice
block [ip 198-51-100-4] at once
We met (at) the station at 9.
She stayed at 12 Oak Street (at the corner).
Parts 312.55 and 0.181 were measured.
Screens have 1920/1080 or 1280/720 points.
Invoice 07700 was paid on 04/05/2016.
The book is ISBN 978-3-16-148410-0.
It took 12:30:45 hours, then 00:15:10.
Lot 900456 weighs 4155 kg.
Flight 555 left gate 0143 at noon.
The disk at 00:1a:2b:3c:4d:5e is full.
Scores were 198-51 and 100-23 in two games.
Pages 203-213 and 113-119 are missing.
Release 4.15.0-55 fixed it.
Version 2.0.1 came out on 2021-03-04.
The house was built in 1987 and sold in 2004.
It costs 12.50 euros, or 1,299 for a hundred.
See section 4.2.1 and table 17 on page 203.
Between 1914 and 1918 some 65000 letters were lost.
The ratio was 3.14159 and the error 0.002.
Order 20817 has 3 parts of 250 g each.
At 10:45 the train left platform 9 with 312 people.
Licensed under the Apache License, Version 2.0.
Licensed under CC BY-NC 4.0.
Chapter 12 begins with a quote from 1605.
The file has 1048576 bytes and 7340 lines.
token = 64be2443-9e3e-49cf and nothing else
Meet us @ noon in room 5.
He won 3-2, 6-4 and 7-5 in two hours.
The code 9f86d081884c7d65 is a checksum.
Add 250 ml of milk and 2 eggs.
Released 1999-12-31, revised 2003.
On 3/7/2016 the score was 21:19.
"""


def labelled_lines() -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Each line without brackets, and its spans: start, end, kind."""
    out = []
    for line in EXAMPLES.strip().splitlines():
        text, spans = "", []
        for plain, kind, marked in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]*)\])?", line):
            text += plain
            if kind:
                spans.append((len(text), len(text) + len(marked), kind))
                text += marked
        out.append((text, spans))
    return out
