"""The form page's answers agree with the jobs that make their parts."""

import json

import pytest

from dermaspark.plans import jobs


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_each_form_request_gets_its_error_or_its_answer(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    forms = {r.request_id: r for r in jobs.Inputs(spark, folder).form_requests().collect()}
    valid = {r.request_id: r.accepted for r in jobs.validate_form_requests(spark, folder).collect()}
    answers = {r.request_id: r for r in jobs.parse_model_answers(spark, folder).collect()}
    best = {}
    for r in sorted(jobs.form_recommend(spark, folder).where("not no_match").collect(), key=lambda r: r.rank):
        best.setdefault(r.request_id, []).append((r.product_name, r.concerns, r.ingredient_list))
    rows = jobs.form_response(spark, folder).collect()
    assert sorted(r.request_id for r in rows) == sorted(forms) and {bool(r.error) for r in rows} == {True, False}
    for r in rows:
        if not valid[r.request_id]:
            assert r.error and set(r[2:]) == {None}
            continue
        form, answer = forms[r.request_id], answers.get(r.request_id)
        assert r.error is None
        assert [r.skin_type, r.concerns, r.ingredients] == [(form[c] or "").strip() for c in ("skin_type", "concerns", "ingredients")]
        assert r.skin_type in r.prompt and "product_name" in r.prompt
        assert [tuple(x) for x in r.rag_result] == best.get(r.request_id, [])
        assert r.no_match_message == (None if r.rag_result else jobs.NO_MATCH_MESSAGE)
        if answer is None:
            assert r.ai_result is None
        elif answer.ok:
            assert json.loads(r.ai_result) == json.loads(answer.answer)
        else:
            assert json.loads(r.ai_result)[0]["raw"] == answer.raw


def test_equal_requests_of_both_channels_get_equal_prompts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    prompts = {r.request_id: r.prompt for r in jobs.build_prompts(spark, folder).collect()}
    prompts |= {r.request_id: r.prompt for r in jobs.form_response(spark, folder).where("error is null").collect()}
    seen, both = {}, 0
    for r in jobs.normalize_requests(spark, folder).collect():
        if r.request_id in prompts:
            key = (r.skin_type, tuple(r.concerns), tuple(r.ingredients))
            both += key in seen
            assert seen.setdefault(key, prompts[r.request_id]) == prompts[r.request_id]
    assert both
