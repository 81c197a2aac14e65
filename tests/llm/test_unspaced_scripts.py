"""The quality filter on scripts that put no spaces between words (texts made up for the test)."""

from circulo.llm import quality

CLEAN = {
    1: "图书馆每天早上八点开门，晚上十点关门。学生可以借三本书，两周之内归还，逾期需要支付罚款。",
    2: "図書館は朝八時に開き、夜十時に閉まります。学生は三冊まで借りることができ、二週間以内に返します。",
    3: "ห้องสมุดเปิดเวลาแปดโมงเช้าและปิดเวลาสี่ทุ่ม นักศึกษายืมหนังสือได้สามเล่มและต้องคืนภายในสองสัปดาห์",
}
POOR = {4: "图书馆", 5: "一二三四五六七八九十一二三四五六七八九十 ### ### ### ###", 6: "too short", 7: "好书好书好书好书好书 " * 40, 8: "x" * 200}


def test_clean_texts_stay_and_poor_ones_go(spark):
    docs = spark.createDataFrame(list((CLEAN | POOR).items()), "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(CLEAN)
