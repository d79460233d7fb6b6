from revledger import jobs


def test_spec_findings_on_odd_specification(spark, odd):
    found = {(r.check, r.subject, r.detail) for r in jobs.spec_validation(spark, odd).collect()}
    assert ("anchor_unknown_group", "ghost", "5") in found
    assert ("anchor_out_of_range", "far", "77") in found
    assert ("group_unanchored", "spare", "") in found
    assert ("member_repeated", "land_ind", "18") in found
    assert ("member_missing", "local", "20") in found
    assert ("rule_without_line", "999001", "") in found
    assert ("line_without_rule", "250000", "") in found
    assert ("district_unreported", "67", "") in found


def test_rule_book_findings(spark, sf001):
    found = {(r.rule_no, r.term_no, r.check) for r in jobs.rule_book_validation(spark, sf001).collect()}
    assert (37, 1, "missing_chapter") in found
    assert (4, 4, "negative_coef") in found
    assert (25, 0, "line_code_repeated") in found and (37, 0, "line_code_repeated") in found


def test_layout_positions_and_styles(spark, sf001):
    pos = jobs.report_positions(spark, sf001)
    styles = jobs.row_style_tags(spark, sf001)
    one_day = pos.select("report_date").first()[0]
    rows = pos.filter(pos.report_date == one_day).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    kinds = [r.row_kind for r in rows]
    assert kinds.count("subtotal") >= 1
    st = {r.position: r.styles for r in styles.filter(styles.report_date == one_day).collect()}
    assert set(st) == {r.position for r in rows}
