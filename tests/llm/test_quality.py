"""Ordinary text of languages that the vocabulary serves badly."""

import os

from pricelake.llm import quality

ORDINARY = {
    "vietnamese": "Người dân trong làng đi xuống bờ sông vào buổi sáng cùng với những người bạn cũ của họ. Một số người mang theo bánh mì và phô mai.",
    "bytes": "ሰዎች ሁሉ ነጻና እኩል በመብትና በክብር የተፈጠሩ ናቸው። ማሰብና መወሰን የሚችል አእምሮ ስላላቸው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት አለበት።",
    "azerbaijani": "Bütün insanlar ləyaqət və hüquqlarına görə azad və bərabər doğulurlar. Onların şüurları və vicdanları var.",
    "yoruba": "Gbogbo ènìyàn ni a bí ní òmìnira; iyì àti ẹ̀tọ́ kọ̀ọ̀kan sì dọ́gba. Wọ́n ní ẹ̀bùn làákàyè àti ti ẹ̀rí-ọkàn, ó sì yẹ kí wọn ó máa hùwà sí ara wọn.",
    "cyrillic": "Хүн бүр төрж мэндлэхэд эрх чөлөөтэй, адилхан нэр төртэй, ижил эрхтэй байдаг.",
}


def test_ordinary_text_of_any_script_is_accepted():
    measure = quality.fertility(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).measure
    measured = list(measure(list(ORDINARY.values())))
    assert [m[0] for m in measured] == list(ORDINARY)
    assert all(quality.accepted(*m) for m in measured)
    # Random letters, broken characters and emoji, made up for the test.
    junk = ["xkq zvbn wrtp lkjh qwpo mnbz xcvk jhgf dslk qwpo eirt zmxn vbkj shdq wlpz kxjc", "\ufffd\ufffd\ufffd \ufffd\ufffd " * 9, "🦤🪤🫠🪿 🫨🪼🫎 🪻🫚🫛 🪭🪮🪯"]
    assert not any(quality.accepted(*m) for m in measure(junk))
