"""DuckDB SQL equivalents of the ``people`` queries. Absences are exploded into one row per day."""

from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.queries.feeds_sql import weekly_hours_sql, with_clean_ctes
from staffgauge.queries.report_sql import with_report_ctes

_TODAY = f"DATE '{DEFAULT_AS_OF}'"

PRIORITY_LEAVE_SQL = with_report_ctes("""
    SELECT person_id, src_row, leave_type, start_date, end_date, leave_days, leave_current, is_medical, is_vacation
    FROM chosen""")

MEDICAL_LEAVE_SPELLS_SQL = with_clean_ctes(
    """
    SELECT person_id, min(day) AS spell_start, max(day) AS spell_end, count(DISTINCT day)::INT AS spell_days,
           count(DISTINCT (start_date, end_date)) AS leaves, max(leave_days) AS longest_leave_days
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY person_id ORDER BY day))::INT AS spell FROM sick)
    GROUP BY person_id, spell""",
    sick="SELECT *, start_date + unnest(range(leave_days))::INT AS day FROM leaves WHERE is_medical",
)

MASKED_MEDICAL_LEAVES_SQL = with_report_ctes(
    "FROM flagged WHERE is_hidden OR is_open_ended OR is_renewed",
    flagged=f"""
        SELECT person_id, leave_type AS chosen_type,
               person_id IN (SELECT person_id FROM leaves
                             WHERE is_medical AND leave_current AND leave_days > 15) AS is_hidden,
               person_id IN (SELECT person_id FROM leaves
                             WHERE is_medical AND end_date IS NULL AND start_date <= {_TODAY} - 15) AS is_open_ended,
               person_id IN (SELECT person_id FROM ({MEDICAL_LEAVE_SPELLS_SQL})
                             WHERE spell_days > 15 AND {_TODAY} BETWEEN spell_start AND spell_end
                             EXCEPT SELECT person_id FROM leaves
                             WHERE is_medical AND leave_current AND leave_days > 15) AS is_renewed
        FROM chosen SEMI JOIN roster USING (person_id)
        WHERE (is_medical AND leave_current AND leave_days > 15) IS NOT TRUE""",
)

MONTHLY_STORE_ABSENCE_SQL = with_clean_ctes(
    """
    SELECT store_code, date_trunc('month', day)::DATE AS month_start, count(DISTINCT person_id) AS people,
           count(DISTINCT (person_id, day)) AS absent_days,
           count(DISTINCT (person_id, day)) FILTER (is_medical) AS medical_days,
           count(DISTINCT (person_id, day)) FILTER (is_vacation) AS vacation_days
    FROM away JOIN (SELECT DISTINCT person_id, store_key FROM roster) USING (person_id) JOIN stores USING (store_key)
    WHERE store_key != '' GROUP BY ALL""",
    away=f"SELECT *, start_date + unnest(range(least(end_date, {_TODAY}) - start_date + 1))::INT AS day FROM leaves",
)

EMPLOYMENT_SPELLS_SQL = with_clean_ctes(
    """
    SELECT person_id, hired_on, spell_no, coalesce(left_on, next_hire - 1) AS ended_on,
           if(left_on IS NOT NULL, 'termination', if(next_hire IS NOT NULL, 'rehire', 'open')) AS ended_by,
           (ended_on - hired_on + 1)::INT AS spell_days
    FROM (SELECT *, (SELECT min(event_at::DATE) FROM terminations t
                     WHERE t.person_id = s.person_id AND event_at::DATE >= hired_on
                       AND event_at::DATE < coalesce(next_hire, 'infinity')) AS left_on
          FROM starts s)""",
    starts="""
        SELECT *, (row_number() OVER later)::INT AS spell_no, lead(hired_on) OVER later AS next_hire
        FROM (SELECT DISTINCT person_id, event_at::DATE AS hired_on FROM hires WHERE event_at IS NOT NULL)
        WINDOW later AS (PARTITION BY person_id ORDER BY hired_on)""",
)

MONTHLY_TURNOVER_SQL = with_clean_ctes(
    """
    SELECT job_group, month_start,
           count(*) FILTER (hired_on < month_start AND (ended_on < month_start) IS NOT TRUE) AS opening_headcount,
           count(*) FILTER (last_day(hired_on) = last_day(month_start)) AS hires,
           count(*) FILTER (last_day(ended_on) = last_day(month_start)) AS exits,
           opening_headcount + hires - exits AS closing_headcount,
           exits / nullif((opening_headcount + closing_headcount) / 2, 0) AS turnover
    FROM months JOIN spells USING (job_group) GROUP BY job_group, month_start""",
    spells=f"""
        SELECT hired_on, ended_on, coalesce(job_group, '') AS job_group
        FROM ({EMPLOYMENT_SPELLS_SQL}) LEFT JOIN hr_titles USING (person_id) LEFT JOIN catalog USING (job_title)""",
    months="""
        SELECT job_group,
               unnest(generate_series(date_trunc('month', min(hired_on)), DATE '2026-01-01', INTERVAL 1 MONTH))::DATE
               AS month_start
        FROM spells GROUP BY job_group""",
)

TERMINATED_ON_ROSTER_SQL = with_clean_ctes(f"""
    SELECT person_id, terminated_on, ({_TODAY} - terminated_on)::INT AS days_since, count(*) AS roster_rows
    FROM (SELECT person_id, max(event_at::DATE) AS terminated_on FROM terminations
          WHERE event_at < {_TODAY} GROUP BY ALL) gone
    JOIN roster USING (person_id)
    WHERE NOT EXISTS (FROM hires WHERE hires.person_id = gone.person_id
                                   AND event_at::DATE BETWEEN terminated_on + 1 AND {_TODAY})
    GROUP BY ALL""")

ROSTER_CHANGES_SQL = with_clean_ctes(
    """
    SELECT *, if(EXISTS (FROM earlier o WHERE (o.export_date, o.person_id) = (c.export_date, c.person_id)),
                 'moved_in', 'joined') AS change_type
    FROM (FROM later EXCEPT FROM earlier) c
    UNION ALL
    SELECT *, if(EXISTS (FROM later o WHERE (o.export_date, o.person_id) = (c.export_date, c.person_id)),
                 'moved_out', 'left')
    FROM (FROM earlier EXCEPT FROM later) c""",
    steps="""
        SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
        FROM archive GROUP BY export_date QUALIFY previous_date IS NOT NULL""",
    pairs="SELECT export_date AS day, person_id, store_key FROM archive WHERE person_id != '' AND store_key != ''",
    later="SELECT export_date, person_id, store_key, previous_date FROM steps JOIN pairs ON day = export_date",
    earlier="SELECT export_date, person_id, store_key, previous_date FROM steps JOIN pairs ON day = previous_date",
)

TITLE_SOURCE_CONFLICTS_SQL = with_clean_ctes(
    """
    SELECT pairs.*, coalesce(a.fte, 1) AS roster_weight, coalesce(b.fte, 1) AS hr_weight,
           (hr_weight - roster_weight) * roster_rows AS effect_fte
    FROM pairs LEFT JOIN weight a ON a.job_title = roster_title LEFT JOIN weight b ON b.job_title = hr_title""",
    weight="SELECT job_title, coalesce(group_fte, catalog_fte) AS fte FROM catalog LEFT JOIN factors USING (job_group)",
    pairs="""
        SELECT r.job_title AS roster_title, h.job_title AS hr_title, count(*) AS roster_rows,
               count(DISTINCT person_id) AS people
        FROM roster r JOIN hr_titles h USING (person_id)
        WHERE r.job_title NOT IN ('', h.job_title) AND h.job_title != '' GROUP BY ALL""",
)

TITLE_WEIGHT_DISAGREEMENTS_SQL = with_report_ctes(f"""
    SELECT job_title, weekly_hours, round(weekly_hours / 44, 6)::DECIMAL(18, 6) AS title_fte, nominal_fte,
           weight_source, roster_rows, (nominal_fte - title_fte) * roster_rows AS excess_fte
    FROM (SELECT job_title, {weekly_hours_sql("job_title")} AS weekly_hours, nominal_fte, weight_source,
                 count(*) AS roster_rows
          FROM weights GROUP BY ALL)
    WHERE nominal_fte != title_fte""")
