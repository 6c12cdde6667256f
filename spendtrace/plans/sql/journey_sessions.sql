-- Each session of a known visitor with its journey, its place there, and the journey's end.
WITH marked AS (
    SELECT *, coalesce(lag(order_id) OVER visits IS NOT NULL
                       OR started_at > lag(started_at) OVER visits + INTERVAL 720 HOURS, true)
               AS opens
    FROM distinct_sessions
    WHERE visitor_id IS NOT NULL
    WINDOW visits AS (PARTITION BY visitor_id ORDER BY started_at, session_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER visits)::INTEGER AS journey_number
    FROM marked
    WINDOW visits AS (PARTITION BY visitor_id ORDER BY started_at, session_id)
)
SELECT *, row_number() OVER (journey ORDER BY started_at, session_id) AS place,
       count(*) OVER journey AS sessions, max(started_at) OVER journey AS ended_at
FROM numbered
WINDOW journey AS (PARTITION BY visitor_id, journey_number)
