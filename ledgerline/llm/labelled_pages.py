"""Small labelled pages from which main-text extraction learns its weights.

The pages are made up.  Each is a list of (HTML, is main text) pieces in page
order; together the pieces are the page.
"""

PAGES = [
    [
        ('<header class="site-header masthead banner"><a href="/">Daily Harbour</a></header>', False),
        ('<nav class="menu nav navbar navigation"><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul></nav>', False),
        ('<article class="post entry"><h1>Ferry returns</h1><p>The ferry came back on Monday after repairs.</p><p>It will <b>sail</b> daily.</p></article>', True),
        ('<aside class="sidebar widget related"><h3>Read next</h3><ul><li><a href="/c">Tides</a></li></ul></aside>', False),
        ('<footer class="site-footer footer copyright"><p>All rights reserved</p></footer>', False),
    ],
    [
        ('<div class="cookie consent notice gdpr alert"><p>We use cookies</p><button>Accept</button></div>', False),
        ('<div class="ad ads advert advertisement sponsored promo"><p>Buy two lamps today</p></div>', False),
        ('<main class="content"><h2>How bees sleep</h2><p>Bees sleep at night. They hold each other by the feet.</p><blockquote>They do.</blockquote></main>', True),
        ('<section id="comments" class="comment comments-area replies respond discussion disqus"><p>Great text, thanks</p><p>First comment here</p></section>', False),
        ('<form class="newsletter subscribe signup search login"><label>Your mail</label><input><select><option>Weekly</option></select></form>', False),
    ],
    [
        ('<div class="header topbar"><span>Garden notes</span></div><div class="breadcrumb breadcrumbs"><a href="/">Start</a></div>', False),
        ('<div class="article-body text"><div class="entry-header post-header article-header story-header"><h1>Pruning roses</h1></div><p>Cut above a bud in early spring, when frost is over.</p><ul><li>Use sharp tools.</li></ul></div>', True),
        ('<div class="share social"><a href="/s">Share</a></div><div class="pagination pager"><a href="/2">Next</a></div>', False),
        ('<div class="popup modal overlay"><p>Join us</p></div><div class="tags meta"><a href="/t">roses</a></div>', False),
    ],
]
