-- Every offer row with the day it was posted, and that day again as jour if the calendar has it.
SELECT *,
    try_strptime(regexp_extract(trim(date_posted, $SPACES), '^(\d{4}-\d\d-\d\d)($|T| )', 1), '%Y-%m-%d') AS opening,
    CASE WHEN year(opening) > 0 THEN opening::DATE END AS posted,
    CASE WHEN posted BETWEEN '2010-01-01' AND '2099-12-30' THEN posted END AS jour
FROM f_offres
