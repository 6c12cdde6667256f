-- The cleaned traffic sources that stand for each channel.
SELECT channel, unnest(sources) AS known_source
FROM (VALUES
    ('meta', ['facebook', 'fb', 'instagram', 'ig', 'meta']),
    ('google', ['google', 'adwords', 'youtube']),
    ('email', ['email', 'klaviyo', 'newsletter']),
    ('organic', ['', 'organic', 'direct'])
) AS listed (channel, sources)
