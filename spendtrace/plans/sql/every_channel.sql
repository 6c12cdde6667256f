-- The five channels.
SELECT channel FROM known_sources UNION SELECT 'other'
