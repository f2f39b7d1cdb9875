"""Good texts are kept in capitals and in scripts whose stop words are not listed. Made up for this test."""

from moorline.llm import quality_rules

ENGLISH = ("The harbour was quiet in the morning and the crew of the old ship waited for the tide, which is "
           "late at this time of the year and never as high as it was before the war.")
RUSSIAN = ("Утром в гавани было тихо, и команда старого корабля ждала прилива, который в это время года приходит "
           "поздно и никогда не бывает таким высоким, каким он был раньше, до большой войны.")
ARABIC = ("كان الميناء هادئا في الصباح وانتظر طاقم السفينة القديمة المد الذي يأتي متأخرا في هذا الوقت من السنة "
          "ولا يرتفع أبدا كما كان يرتفع قبل الحرب الكبيرة في تلك الأيام البعيدة")
NOISE = " ".join(f"qz{i}x vk{i}b" for i in range(20))


def test_capitals_and_other_scripts_are_judged_alike(spark):
    texts = {"english": ENGLISH, "capitals": ENGLISH.upper(), "russian": RUSSIAN, "arabic": ARABIC, "noise": NOISE}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    kept = {r["name"]: r["kept"] for r in quality_rules.apply_rules(docs).collect()}
    assert kept == {"english": True, "capitals": True, "russian": True, "arabic": True, "noise": False}
