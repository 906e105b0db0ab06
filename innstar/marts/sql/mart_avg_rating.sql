SELECT sum(rating) / count(*) AS average_rating FROM valid_stays
