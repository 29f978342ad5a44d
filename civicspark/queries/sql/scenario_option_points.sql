-- Each field's option weights; the first option is the field's default.
WITH weights (field, points) AS (
    VALUES
        ('movement', MAP {'busy-avenue': 2, 'subway-platform': 8, 'side-street': 7,
            'transit-hub': 9, 'tourist-zone': 10, 'waterfront-walk': 7, 'park-cut-through': 6}),
        ('activity', MAP {'just-walking': 0, 'walking-texting': 8, 'headphones-on': 9,
            'post-drinks-confidence': 13, 'lost-pretending': 10, 'tourist-mode': 11,
            'rideshare-wait': 7, 'late-night-food-run': 8, 'camera-out': 12, 'shopping-bags': 9,
            'dog-walking': 4, 'commute-rush': 6, 'date-night-stroll': 3}),
        ('awareness', MAP {'casually-alert': 0, 'head-on-swivel': -8, 'vibing-not-observing': 11,
            'main-character-energy': 17, 'wired-but-tired': 8}),
        ('appearance', MAP {'low-key-local': -3, 'corporate-clean': 2, 'standing-out': 6,
            'rob-me-outfit': 14, 'tourist-lanyard': 12}),
        ('environment', MAP {'bright-busy': -5, 'rainy-empty': 8, 'sketchy-quiet': 12,
            'crowded-chaos': 5, 'construction-canyon': 10}),
        ('group_context', MAP {'with-a-friend': 0, 'solo-mission': 6, 'group-energy': -6,
            'lone-wolf-2am': 17, 'pair-outing': 1, 'tour-squad': -7}),
        ('chaos', MAP {'responsible-citizen': -4, 'little-reckless': 4, 'bad-decisions-pending': 10,
            'lets-see-what-happens': 16})
), chosen AS (
    SELECT scenario_id, field, coalesce(points[coalesce(choice, map_keys(points)[1])], 0) AS worth
    FROM risk_scenarios UNPIVOT INCLUDE NULLS (choice FOR field IN (
        movement, activity, awareness, appearance, environment, group_context, chaos))
    JOIN weights USING (field)
)
SELECT scenario_id,
    (sum(worth) FILTER (field = 'movement'))::BIGINT AS route_points,
    (sum(worth) FILTER (field <> 'movement'))::BIGINT AS behavior_points
FROM chosen GROUP BY ALL
