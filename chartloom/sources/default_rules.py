"""Minimal default rule lists, used when a job is not given a list of that name. Real datasets need longer lists."""

_CLINIC_ADMISSION = (
    "chief complaint",
    "history of present illness",
    "past medical history",
    "admission medications",
    "allergies",
    "physical examination",
    "family history",
    "social history",
)
_CLINIC_DISCHARGE = (
    "procedures",
    "laboratory results",
    "hospital course",
    "assessment and plan",
    "discharge medications",
    "discharge diagnosis",
)
_MARKERS = ("CHIEF COMPLAINT: ", "PRESENT ILLNESS: ", "MEDICAL HISTORY: ")

# Common English stop words that can occur in a code title after punctuation is removed.
_STOP_WORDS = """
    a about above after again against all am an and any are as at be because been before being below between both but
    by can d did do does doing down during each few for from further had has have having he her here hers herself him
    himself his how i if in into is it its itself just m me more most my myself no nor not now o of off on once only or
    other our ours ourselves out over own re s same she should so some such t than that the their theirs them
    themselves then there these they this those through to too under until up very was we were what when where which
    while who whom why will with y you your yours yourself yourselves
""".split()

DEFAULT_RULES = {
    "annotated_admission": _CLINIC_ADMISSION,
    "annotated_discharge": _CLINIC_DISCHARGE,
    "annotated_markers": _MARKERS,
    "predicted_admission": _CLINIC_ADMISSION,
    "predicted_discharge": _CLINIC_DISCHARGE,
    "predicted_markers": _MARKERS,
    "gold_admission": _CLINIC_ADMISSION,
    "transcription_admission": tuple(heading.upper() for heading in _CLINIC_ADMISSION),
    "transcription_discharge": tuple(heading.upper() for heading in _CLINIC_DISCHARGE),
    "case_report_admission": (
        "case",
        "case report",
        "case presentation",
        "case description",
    ),
    "case_report_discharge": ("outcome", "discussion", "conclusion"),
    "encyclopedia_admission": ("disease.symptom", "disease.cause"),
    "encyclopedia_discharge": (
        "disease.diagnosis",
        "disease.treatment",
        "disease.prognosis",
    ),
    "question_answer_admission": ("symptoms", "causes"),
    "question_answer_discharge": ("treatment", "complications", "outlook"),
    "boilerplate": (),
    "stop_words": _STOP_WORDS,
}
