-- uses: lead_journeys
SELECT what_happened, row_number() OVER (ORDER BY count(*) DESC, what_happened)::INT AS journey_rank,
       count(*) AS leads, count(*) / (SELECT count(*) FROM leads) AS share
FROM lead_journeys
GROUP BY what_happened
QUALIFY journey_rank <= 20
