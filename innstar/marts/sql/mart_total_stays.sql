SELECT count(*) AS "count" FROM valid_stays
