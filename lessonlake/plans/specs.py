"""Column specs of the detail (cleaned, typed) tables loaded from raw logs.

Each spec names the raw source, the output columns in order and how each column
is decoded from the JSON line. Column kinds:

- ``text``: the key's text; absent or JSON null give NULL.
- ``int``: bigint from a JSON integer or quoted digits; absent/null 0; else NULL.
- ``score``: decimal(10,1) rounded half-up; absent or unparsable NULL.
- ``score0``: like ``score`` but absent or null give 0.0.
- ``money``: decimal(20,4); absent or unparsable NULL.
- ``time``: timestamp from ``yyyy-MM-dd HH:mm:ss`` read as UTC; else NULL.

A column may list several JSON keys; the first present one wins (some dumps
misspell keys such as ``sequece`` or ``createitme``).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = "text"
    keys: tuple[str, ...] = ()

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class TableSpec:
    table: str            # detail table name, e.g. dwd_member
    source: str           # raw table name, or the dump file name inside dim_log
    columns: tuple[Column, ...]
    from_dump: bool = False
    dated: bool = True    # partitioned by dt and dn (else by dn only, replaced whole)
    derived: tuple[str, ...] = field(default=())  # columns added by a table-specific step

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _cols(spec: str, **overrides) -> tuple[Column, ...]:
    """Parse 'a:int b c:score' into Columns; overrides map a name to its JSON keys."""
    out = []
    for token in spec.split():
        name, _, kind = token.partition(":")
        out.append(Column(name, kind or "text", tuple(overrides.get(name, ()))))
    return tuple(out)


SPECS: dict[str, TableSpec] = {}


def _add(key: str, spec: TableSpec) -> None:
    SPECS[key] = spec


# Members -------------------------------------------------------------------------------
_add("member", TableSpec(
    "dwd_member", "member_log",
    _cols("uid:int ad_id:int birthday email fullname iconurl lastlogin mailaddr memberlevel password "
          "paymoney phone qq register regupdatetime unitname userip zipcode dt dn")))
_add("member_regtype", TableSpec(
    "dwd_member_regtype", "member_regtype_log",
    _cols("uid:int appkey appregurl bdp_uuid createtime isranreg regsource websiteid:int dt dn"),
    derived=("regsourcename",)))
_add("pcentermempaymoney", TableSpec(
    "dwd_pcentermempaymoney", "member_paymoney_log",
    _cols("uid:int paymoney siteid:int vip_id:int dt dn")))
_add("vip_level", TableSpec(
    "dwd_vip_level", "pcenterMemViplevel.log",
    _cols("vip_id:int vip_level start_time end_time last_modify_time max_free min_free next_level operator dn"),
    from_dump=True, dated=False))
_add("base_website", TableSpec(
    "dwd_base_website", "baswewebsite.log",
    _cols("siteid:int sitename siteurl delete:int createtime creator dn"),
    from_dump=True, dated=False))
_add("base_ad", TableSpec(
    "dwd_base_ad", "baseadlog.log",
    _cols("adid:int adname dn"),
    from_dump=True, dated=False))

# Quizzes -------------------------------------------------------------------------------
_add("qz_member_paper_question", TableSpec(
    "dwd_qz_member_paper_question", "quiz_answer_log",
    _cols("userid:int paperviewid:int chapterid:int sitecourseid:int questionid:int majorid:int useranswer "
          "istrue lasttime opertype paperid:int spendtime:int score:score question_answer:int dt dn")))
_add("qz_paper", TableSpec(
    "dwd_qz_paper", "QzPaper.log",
    _cols("paperid:int papercatid:int courseid:int paperyear chapter suitnum papername status creator "
          "createtime totalscore:score chapterid:int chapterlistid:int dt dn"),
    from_dump=True))
_add("qz_point", TableSpec(
    "dwd_qz_point", "QzPoint.log",
    _cols("pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus "
          "excisenum:int pointlistid:int chapterid:int sequence pointdescribe pointlevel typelist score:score "
          "thought remid pointnamelist typelistids pointlist dt dn",
          sequence=("sequece", "sequence")),
    from_dump=True))
_add("qz_center", TableSpec(
    "dwd_qz_center", "QzCenter.log",
    _cols("centerid:int centername centeryear centertype openstatus centerparam description creator "
          "createtime sequence provideuser centerviewtype stage dt dn"),
    from_dump=True))
_add("qz_question", TableSpec(
    "dwd_qz_question", "QzQuestion.log",
    _cols("questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis limitminute "
          "score:score0 splitscore:score0 status optnum:int lecture creator createtime modifystatus attanswer "
          "questag vanalysisaddr difficulty quesskill vdeoaddr dt dn"),
    from_dump=True))
_add("qz_question_type", TableSpec(
    "dwd_qz_question_type", "QzQuestionType.log",
    _cols("quesviewtype:int viewtypename questypeid:int description status creator createtime papertypename "
          "sequence remark splitscoretype dt dn"),
    from_dump=True))
_add("qz_point_question", TableSpec(
    "dwd_qz_point_question", "QzPointQuestion.log",
    _cols("pointid:int questionid:int questype:int creator createtime dt dn"),
    from_dump=True))
_add("qz_site_course", TableSpec(
    "dwd_qz_site_course", "QzSiteCourse.log",
    _cols("sitecourseid:int siteid:int courseid:int sitecoursename coursechapter sequence status creator "
          "createtime helppaperstatus servertype boardid:int showstatus dt dn"),
    from_dump=True))
_add("qz_course", TableSpec(
    "dwd_qz_course", "QzCourse.log",
    _cols("courseid:int majorid:int coursename coursechapter sequence isadvc creator createtime status "
          "chapterlistid:int pointlistid:int dt dn",
          sequence=("sequnece", "sequence")),
    from_dump=True))
_add("qz_course_edusubject", TableSpec(
    "dwd_qz_course_edusubject", "QzCourseEduSubject.log",
    _cols("courseeduid:int edusubjectid:int courseid:int creator createtime majorid:int dt dn"),
    from_dump=True))
_add("qz_website", TableSpec(
    "dwd_qz_website", "QzWebsite.log",
    _cols("siteid:int sitename domain sequence multicastserver templateserver status creator createtime "
          "multicastgateway multicastport dt dn"),
    from_dump=True))
_add("qz_major", TableSpec(
    "dwd_qz_major", "QzMajor.log",
    _cols("majorid:int businessid:int siteid:int majorname shortname status sequence creator createtime "
          "columm_sitetype dt dn",
          columm_sitetype=("columm_sitetype", "column_sitetype")),
    from_dump=True))
_add("qz_business", TableSpec(
    "dwd_qz_business", "QzBusiness.log",
    _cols("businessid:int businessname sequence status creator createtime siteid:int dt dn"),
    from_dump=True))
_add("qz_paper_view", TableSpec(
    "dwd_qz_paper_view", "QzPaperView.log",
    _cols("paperviewid:int paperid:int paperviewname paperparam openstatus explainurl iscontest contesttime "
          "conteststarttime contestendtime contesttimelimit dayiid:int status creator createtime "
          "paperviewcatid:int modifystatus description papertype downurl paperuse paperdifficult testreport "
          "paperuseshow dt dn"),
    from_dump=True))
_add("qz_center_paper", TableSpec(
    "dwd_qz_center_paper", "QzCenterPaper.log",
    _cols("paperviewid:int centerid:int openstatus sequence creator createtime dt dn"),
    from_dump=True))
_add("qz_chapter_list", TableSpec(
    "dwd_qz_chapter_list", "QzChapterList.log",
    _cols("chapterlistid:int chapterlistname courseid:int chapterallnum:int sequence status creator "
          "createtime dt dn"),
    from_dump=True))
# The chapter dump's own ``status`` key is not kept; ``showstatus`` carries that state.
_add("qz_chapter", TableSpec(
    "dwd_qz_chapter", "QzChapter.log",
    _cols("chapterid:int chapterlistid:int chaptername sequence showstatus creator createtime courseid:int "
          "chapternum:int outchapterid:int dt dn"),
    from_dump=True))

# Course sales --------------------------------------------------------------------------
_add("sale_course", TableSpec(
    "dwd_sale_course", "salecourse.log",
    _cols("courseid:int coursename status pointlistid:int majorid:int chapterid:int chaptername "
          "edusubjectid:int edusubjectname teacherid:int teachername coursemanager money:money dt dn"),
    from_dump=True))
_add("course_shopping_cart", TableSpec(
    "dwd_course_shopping_cart", "course_cart_log",
    _cols("courseid:int orderid coursename discount:money sellmoney:money createtime:time dt dn")))
_add("course_pay", TableSpec(
    "dwd_course_pay", "course_pay_log",
    _cols("orderid discount:money paymoney:money createtime:time dt dn",
          createtime=("createtime", "createitme"))))

# Raw tables that hold JSON lines (dim_log lines are grouped by their dump name).
LINE_LOGS = ("member_log", "member_regtype_log", "member_paymoney_log", "quiz_answer_log",
             "course_cart_log", "course_pay_log")
